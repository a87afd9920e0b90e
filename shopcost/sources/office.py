"""Text files as the office keeps them, stored as base64 in a table with one row per file."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def csv_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """The records of headed CSV files: file_no, record_no (from 1) and the named columns as text.

    Columns are found by their heading, wherever they stand; one that a file lacks is null, as
    are empty fields. Quoted fields may hold commas, quotes and line breaks. Blank lines are no
    records. Records are passed on in batches, so a long file is never held as a table.
    """
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for file_no, content in batch.itertuples(index=False):
                text = bytes(content).decode("utf-8-sig", "replace")
                records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
                header = next(records, [])
                at = [header.index(c) if c in header else len(header) for c in columns]
                numbered = ((file_no, n, *[(r[k] or None) if k < min(len(r), len(header)) else None for k in at])
                            for n, r in enumerate(records, 1))
                while part := list(islice(numbered, 10_000)):
                    yield pd.DataFrame(part, columns=["file_no", "record_no", *columns])

    return files.select("file_no", F.unbase64("content").alias("content")).mapInPandas(
        parsed, "file_no long, record_no long, " + ", ".join(f"{c} string" for c in columns))
