"""Report sinks: tables written with a header for people, read back with their schema.

Text is written as it is (no trimming of leading or trailing spaces), timestamps keep their
microseconds, and doubles are written in full so a report reads back to the same values.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopcost.session import output_root

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    # A null is written as text that no column holds, so empty text stays empty
    "nullValue": "\\N",
    "multiLine": "true",
    "escape": '"',
}

#: A file with line breaks in its values is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Default location of a job's output below the configured shared folder of the cluster.

    The location names the source folder by a short digest, so jobs over two plants or two
    snapshots never share an output, a history or a watermark.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/shopcost/{name}/{digest}"


def write_report(df: DataFrame, path: str, fmt: str = "csv",
                 partition_by: list[str] | None = None, order_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing the previous report.

    With ``order_by`` the rows stand in the order of these columns, through all files by name.
    """
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_report(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv"
                ) -> DataFrame:
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)
