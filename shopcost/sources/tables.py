"""Declared schemas of the costing inputs and a loader for a folder of Parquet tables.

Identifiers stay text (leading zeros and spaces matter) and are never inferred. Money,
weights and rates are doubles; a NaN is turned into SQL NULL on input so that a test such
as ``qty >= 1`` behaves like the missing-value test of the costing rules.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "laser_jobs": _schema(("log_id", L), ("machine", S), ("program_id", S), ("start_ts", TS),
                          ("end_ts", TS), ("done_qty", L), ("bad_qty", L)),
    "bending_jobs": _schema(("log_id", L), ("machine", S), ("part_no", S), ("start_ts", TS),
                            ("end_ts", TS), ("done_qty", L), ("bad_qty", L)),
    "welding_jobs": _schema(("log_id", L), ("worker_id", S), ("parent_no", S), ("start_ts", TS),
                            ("end_ts", TS), ("expected_qty", L), ("done_qty", L)),
    "nest_lines": _schema(("program_id", S), ("part_no", S), ("nest_qty", L)),
    "routing_bom": _schema(("part_no", S), ("parent_no", S), ("required_qty", L),
                           ("process_code", S)),
    "material_bom": _schema(("parent_no", S), ("parent_name", S), ("parent_category", S),
                            ("item_no", S), ("component_name", S), ("revision", S), ("spec", S),
                            ("qty", D), ("weight", D), ("area", D), ("product_category", S),
                            ("nesting", S), ("laser", S), ("bending", S), ("welding", S),
                            ("total_weight", D), ("total_area", D)),
    "std_times": _schema(("parent_no", S), ("std_time", S)),
    "hardware_prices": _schema(("component_name", S), ("hardware_price", D)),
    "sheet_prices": _schema(("product_category", S), ("sheet_price", D)),
    "wage_weeks": _schema(("week_no", I), ("nesting_wage", D), ("laser_wage", D),
                          ("bending_wage", D), ("welding_wage", D)),
    "meter_usage": _schema(("row_no", L), ("week_no", I),
                           *[(f"consuming_{m}", D) for m in range(1, 8)]),
    "parent_aliases": _schema(("parent_no", S), ("alias_no", S)),
    "workers": _schema(("worker_id", S), ("worker_name", S)),
    "wage_history": _schema(("week_start", TS), ("nesting_wage", D), ("laser_wage", D),
                            ("bending_wage", D), ("welding_wage", D)),
    "office_files": _schema(("file_no", L), ("file_name", S), ("content", S)),
    # Looked-up unit costs from three lists; a folder may lack them.
    "product_costs": _schema(("row_no", L), ("kind", S), ("parent_no", S), ("paint_cost", D),
                             ("assembly_cost", D), ("laser_out", D), ("bending_out", D),
                             ("welding_out", D), ("paint_out", D), ("other_out", D),
                             ("blackening_out", D), ("punching_out", D)),
}

MATERIAL_COLUMNS = [f.name for f in SCHEMAS["material_bom"].fields]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Pick the declared columns of table ``name`` by name, cast them, NaN to NULL.

    One projection, so the plan of every job over the table stays small.
    """
    cols: list[Column] = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``{folder}/{name}.{fmt}`` with its declared schema; CSV files have a header line."""
    reader = spark.read.format(fmt)
    if fmt == "csv":  # columns are found by their names in the header, all as text at first
        reader = reader.option("header", "true")
    else:
        reader = reader.schema(SCHEMAS[name])
    return conform(reader.load(f"{folder.rstrip('/')}/{name}.{fmt}"), name)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass
class Inputs:
    """The costing inputs of one plant, as DataFrames. Optional lookups may be None."""

    laser_jobs: DataFrame
    bending_jobs: DataFrame
    welding_jobs: DataFrame
    nest_lines: DataFrame
    routing_bom: DataFrame
    material_bom: DataFrame
    std_times: DataFrame
    hardware_prices: DataFrame
    sheet_prices: DataFrame
    wage_weeks: DataFrame
    meter_usage: DataFrame
    parent_aliases: DataFrame
    product_costs: DataFrame | None = None


OPTIONAL = ["product_costs"]
REQUIRED = [f.name for f in fields(Inputs) if f.name not in OPTIONAL]


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Load every costing table of ``folder``; optional lookups are read when present."""
    required = {name: read_table(spark, folder, name) for name in REQUIRED}
    optional = {}
    for name in OPTIONAL:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        optional[name] = read_table(spark, folder, name) if table_exists(spark, path) else None
    return Inputs(**required, **optional)
