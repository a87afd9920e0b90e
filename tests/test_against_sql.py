"""Every result that SQL can state exactly equals its DuckDB statement over the same tables.

The statements compute row by row, without the aggregate-first rewriting of the Spark
plans, so each side checks the other. Run on the smallest scale and on the tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over
from shopcost.plans import analysis, costing, duckdb_sql, pipelines, reviews
from shopcost.streaming import jobs as streaming_jobs

MODULES = (costing, pipelines, analysis, reviews, streaming_jobs)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", duckdb_sql.available())
def test_matches_sql(spark, data_root, scratch, scale, name):
    folder = str(data_root / scale)
    out = job(name)(spark, folder).toPandas()
    expected = duckdb_over(folder).execute(duckdb_sql.check_sql(name)).df()
    problem = diff(out, expected, rel=1e-9)
    assert problem is None, f"{name} at {scale}: {problem}"
