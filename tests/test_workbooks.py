"""Workbooks made for the test: typed tables, prices by month and sheets of many rows."""

from __future__ import annotations

import base64
import io
import tracemalloc
import zipfile
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from shopcost.plans import reviews
from shopcost.sources import workbooks
from shopcost.sources.workbooks import OFFICE_SHEETS

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(*sheets: list[list]) -> bytes:
    """A workbook whose files are numbered against the order of its sheets. Text is shared or, after '=', inline."""
    shared: list[str] = []

    def cell(value, row: int, column: int) -> str:
        at = f'r="{chr(65 + column)}{row}"'
        if value is None:
            return ""
        if isinstance(value, str) and value.startswith("="):
            return f'<c {at} t="inlineStr"><is><r><t>{value[1:2]}</t></r><r><t>{value[2:]}</t></r></is></c>'
        if isinstance(value, str):
            shared.append(f"<si><t>{value}</t><rPh><t>reading</t></rPh></si>")
            return f'<c {at} t="s"><v>{len(shared) - 1}</v></c>'
        return f"<c {at}><v>{value}</v></c>"

    out, n = io.BytesIO(), len(sheets)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for k, rows in enumerate(sheets):
            body = "".join(f'<row r="{r}">' + "".join(cell(v, r, c) for c, v in enumerate(row)) + "</row>"
                           for r, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/sheet{n - k}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{''.join(shared)}</sst>")
        z.writestr("xl/workbook.xml", f"<workbook {NS} {LINKS}><sheets>" + "".join(
            f'<sheet name="s{k}" sheetId="{k + 1}" r:id="r{k}"/>' for k in range(n)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{k}" Target="{"/xl/" if k % 2 else ""}worksheets/sheet{n - k}.xml"/>'
            for k in range(n)) + "</Relationships>")
    return out.getvalue()


def prices(hardware: list[list], stock: list[list]) -> bytes:
    return workbook([["note"]], [["x", "進價", "零件名稱"], *[[None, p, n] for n, p in hardware]], [],
                    [["類別", "平均單價"], *stock])


def plant(folder: str, files: list[tuple[str, bytes]]) -> str:
    rows = [(k, name, base64.b64encode(content).decode()) for k, (name, content) in enumerate(files)]
    pd.DataFrame(rows, columns=["file_no", "file_name", "content"]).to_parquet(f"{folder}/office_files.parquet")
    return folder


BOM = list(OFFICE_SHEETS["material_bom"].headings)


def bom_rows(*lines: dict) -> list[list]:
    return [list(OFFICE_SHEETS["material_bom"].headings.values()), *[[line.get(c) for c in BOM] for line in lines]]


def test_cells_are_found_by_heading_and_typed(spark):
    book = prices([["bolt", 1.5], ["=nut", "12.5"], [None, 2], [" pin ", None]], [])
    files = spark.createDataFrame([("price-2025-01.xlsx", book), ("other.xlsx", book), ("price-odd.xlsx", workbook([]))],
                                  "workbook string, content binary")
    rows = workbooks.sheet_table(files, OFFICE_SHEETS["hardware_prices"]).orderBy("row_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "bolt", 1.5), (1, "nut", None), (2, None, 2.0), (3, " pin ", None)]
    assert workbooks.sheet_table(files, OFFICE_SHEETS["sheet_prices"]).count() == 0


def test_a_folder_of_workbooks(spark, scratch):
    for name in ("price-a.xlsx", "sub/price-b.xlsx"):
        path = Path(scratch) / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(prices([["bolt", 3]], [["S01", 7.25]]))
    tables = workbooks.load_workbook_tables(workbooks.folder_files(spark, scratch), f"{scratch}/tables")
    assert sorted(tuple(r) for r in tables["sheet_prices"].collect()) == [
        ("price-a.xlsx", 0, "S01", 7.25), ("price-b.xlsx", 0, "S01", 7.25)]
    assert tables["material_bom"].count() == 0


def test_many_rows_need_little_memory():
    book = workbook([[k, "text", k / 2] for k in range(200_000)])
    tracemalloc.start()
    assert sum(len(cells) for _, cells in workbooks.sheet_cells(book, 0)) == 600_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000  # the unzipped sheet has over 20 MB, and far more as elements


def test_office_workbooks_become_tables(spark, data_root, scratch):
    rows = reviews.load_price_workbooks(spark, str(data_root / "sf0.001"), scratch)
    assert {r["table"] for r in rows.select("table").distinct().collect()} == set(OFFICE_SHEETS)
    lines = spark.read.parquet(f"{scratch}/material_bom")
    assert lines.where("parent_no is null or qty is null").count() == 0
    usage = spark.read.parquet(f"{scratch}/meter_usage")
    assert usage.where("row_no = 0 and week_no is not null").count() == 0  # the leftover header
    assert usage.where("row_no > 0 and week_no is null").count() == 0


def test_prices_and_material_cost_by_month(spark, scratch):
    line = {"parent_no": "P1", "parent_category": "C", "product_category": "F01", "component_name": "bolt", "qty": 4.0}
    sheet = {"parent_no": "P1", "parent_category": "C", "product_category": "S01", "component_name": "x", "total_weight": 2.0}
    folder = plant(scratch, [
        ("price-2025-01.xlsx", prices([["bolt", 9]], [])),  # saved again below
        ("price-2025-03.xlsx", prices([["bolt", "8"], ["bolt", 3], ["bolt", 5]], [["S01", 10]])),
        ("price-2025-01.xlsx", prices([["bolt", 2]], [["S02", 1]])),
        ("price-2025-02.xlsx", prices([["bolt", "7"]], [])),
        ("bom-1.xlsx", workbook([], bom_rows(line, line, sheet))),
        ("bom-2.xlsx", workbook([], bom_rows(line, {**line, "item_no": "2", "qty": None}, {**line, "parent_no": None})))])
    changed = reviews.price_changes(spark, folder).collect()
    assert [tuple(r) for r in changed] == [("hardware", "bolt", "2025-03", 3.0, "2025-01", 2.0, 0.5)]
    cost = reviews.material_cost_by_month(spark, folder, f"{scratch}/report")
    # bolt 4 pieces, sheet 2 kg, and a bolt line without quantity
    assert [tuple(r) for r in cost.collect()] == [
        ("2025-01", "P1", "C", 3, 2, 8.0), ("2025-02", "P1", "C", 3, 2, 8.0), ("2025-03", "P1", "C", 3, 1, 32.0)]


def test_reports_are_written_in_key_order(spark, data_root, scratch):
    from shopcost.plans import costing

    costing.cost_sheet(spark, str(data_root / "sf0.001"), scratch)
    files = sorted(Path(scratch).glob("part-*.csv"))
    keys = [k for f in files for k in pd.read_csv(f, dtype=str, na_values="\\N", keep_default_na=False)[["parent_no", "parent_category"]].itertuples(
        index=False, name=None)]
    assert len(keys) == spark.read.option("header", True).csv(scratch).where(F.col("parent_no").isNotNull()).count()
    assert keys == sorted(keys, key=lambda k: [p.encode() for p in k])
