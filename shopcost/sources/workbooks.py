"""Spreadsheet workbooks (.xlsx) as typed tables: price lists, wages, meter usage and BOMs.

Each task reads one sheet of a workbook at a time and passes its rows on in batches. The sheet's
XML is parsed while it is unzipped, so a task holds the zipped workbook and the sheet's shared
texts, but never all of its rows. Columns are found by their headings, wherever they stand.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from array import array
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shopcost.sources.tables import SCHEMAS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

ROWS = "workbook string, row_no long, cells array<string>, is_text array<boolean>"

#: Rows of a sheet that are passed on together.
ROWS_AT_ONCE = 5_000


class Sheet(NamedTuple):
    """Where a table is kept: workbooks whose names begin so, a sheet by its order from 0, headings by column."""
    table: str
    files: str
    sheet_no: int
    headings: dict[str, str]


#: The sheets in which the office keeps its tables.
OFFICE_SHEETS = {s.table: s for s in (
    Sheet("hardware_prices", "price-", 1, {"component_name": "零件名稱", "hardware_price": "進價"}),
    Sheet("sheet_prices", "price-", 3, {"product_category": "類別", "sheet_price": "平均單價"}),
    Sheet("wage_weeks", "wages-", 0, {"week_no": "週數", "nesting_wage": "排版薪資", "laser_wage": "雷射薪資",
                                      "bending_wage": "折床薪資", "welding_wage": "焊接薪資"}),
    Sheet("meter_usage", "meters-", 0, {"week_no": "week"} | {f"consuming_{m}": f"consuming_{m}" for m in range(1, 8)}),
    Sheet("material_bom", "bom-", 1, {
        "parent_no": "母件編號", "parent_name": "母件名稱", "parent_category": "母件類別", "item_no": "項次編號",
        "component_name": "零件名稱", "revision": "版本", "spec": "規格", "qty": "數量", "weight": "重量", "area": "面積",
        "product_category": "產品類別", "nesting": "排版", "laser": "雷射", "bending": "折床", "welding": "焊接",
        "total_weight": "總重", "total_area": "總面積"}),
)}


class SharedTexts:
    """The texts that cells of a workbook refer to by number, without an object for each."""

    def __init__(self, parts: Iterator[ET.Element]):
        self.raw, self.ends = bytearray(), array("q", [0])
        for item in parts:
            self.raw += _text(item).encode()
            self.ends.append(len(self.raw))

    def __getitem__(self, k: int) -> str:
        return self.raw[self.ends[k]:self.ends[k + 1]].decode()


def _text(node: ET.Element) -> str:
    """The text of a cell or shared item, which may be in runs; readings of characters aren't part of it."""
    runs = node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(t.text or "" for t in runs)


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements ``name`` of a part of the workbook, each forgotten after use."""
    with book.open(part) as stream:
        open_: list[ET.Element] = []
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                open_.append(node)
                continue
            open_.pop()
            if node.tag == _MAIN + name:
                yield node
                if open_:
                    open_[-1].clear()


def _column(reference: str) -> int:
    """The number, from 0, of the column in a cell reference such as AB12."""
    return reduce(lambda n, letter: 26 * n + ord(letter) - 64, re.match("[A-Z]+", reference)[0], 0) - 1


def _sheet_part(book: zipfile.ZipFile, sheet_no: int) -> str | None:
    """The part that holds a sheet, by the order of the sheets in the manifest."""
    sheets = ET.fromstring(book.read("xl/workbook.xml")).findall(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet_no >= len(sheets):
        return None
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    target = targets[sheets[sheet_no].get(_LINK)]
    return target[1:] if target.startswith("/") else f"xl/{target}"


def sheet_cells(content: bytes, sheet_no: int) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Each row of a sheet: its number from 0, and text and kind (is it text?) of its filled cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part = _sheet_part(book, sheet_no)
        if part is None:
            return
        shared = "xl/sharedStrings.xml"
        texts = SharedTexts(_elements(book, shared, "si") if shared in book.namelist() else iter(()))
        row_no = -1
        for row in _elements(book, part, "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            cells, column = {}, -1
            for cell in row.iterfind(f"{_MAIN}c"):
                column = _column(cell.get("r")) if cell.get("r") else column + 1
                kind, value = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
                if kind == "inlineStr":
                    cells[column] = _text(cell.find(f"{_MAIN}is")), True
                elif value is not None:
                    cells[column] = (texts[int(value)] if kind == "s" else value), kind in ("s", "str", "e")
            yield row_no, cells


def sheet_rows(files: DataFrame, sheet_no: int, headings: list[str]) -> DataFrame:
    """The rows below the first one of a sheet in each of ``files`` (columns workbook and content).

    ``cells`` holds the cells under ``headings``, and ``is_text`` whether each is text; both are null
    for an empty cell and for a heading that the sheet lacks. ``row_no`` counts from 0. Files without
    such a sheet have no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.bool_())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                names=["workbook", "row_no", "cells", "is_text"])

        for batch in batches:
            for name, content in zip(batch["workbook"], batch["content"], strict=True):
                columns, rows = [], []
                for row_no, cells in sheet_cells(content.as_py(), sheet_no):
                    if row_no == 0:
                        at = {text: k for k, (text, _) in reversed(cells.items())}
                        columns = [at.get(h, -1) for h in headings]
                        continue
                    found = [cells.get(k, (None, None)) for k in columns or [-1] * len(headings)]
                    rows.append((name.as_py(), row_no - 1, [v for v, _ in found], [t for _, t in found]))
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return files.select("workbook", "content").repartition("workbook").mapInArrow(read, ROWS)


def sheet_table(files: DataFrame, sheet: Sheet) -> DataFrame:
    """A table from its sheet in each workbook of ``files``: workbook, row_no and its declared columns.

    A cell that is text has no value in a column of numbers, even if its text looks like one.
    """
    columns = list(sheet.headings)
    rows = sheet_rows(files.where(F.col("workbook").startswith(sheet.files)), sheet.sheet_no, list(sheet.headings.values()))

    def typed(field: StructField) -> Column:
        k = columns.index(field.name)
        value = F.col("cells")[k]
        if not isinstance(field.dataType, StringType):
            value = F.when(~F.col("is_text")[k], value).try_cast("double").try_cast(field.dataType)
        return value.alias(field.name)

    return rows.select("workbook", "row_no", *[typed(f) for f in SCHEMAS[sheet.table].fields if f.name in columns])


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks of a folder and its subfolders: name and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return files.load(folder).select(F.element_at(F.split("path", "/"), -1).alias("workbook"), "content")


def stored_files(files: DataFrame) -> DataFrame:
    """The workbooks in a table of files (file_no, file_name, content in base64): name and content.

    Of equal names only the file with the greatest number counts.
    """
    files = files.where(F.col("file_name").endswith(".xlsx"))
    latest = files.groupBy("file_name").agg(F.max("file_no").alias("file_no"))
    return files.join(latest, ["file_name", "file_no"], "left_semi").select(
        F.col("file_name").alias("workbook"), F.unbase64("content").alias("content"))


def load_workbook_tables(files: DataFrame, out: str, sheets: dict[str, Sheet] = OFFICE_SHEETS) -> dict[str, DataFrame]:
    """Write the table of each sheet in ``files`` as Parquet below ``out``; returns the written tables."""
    tables = {}
    for name, sheet in sheets.items():
        table = sheet_table(files, sheet)
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        tables[name] = files.sparkSession.read.schema(table.schema).parquet(f"{out}/{name}")
    return tables
