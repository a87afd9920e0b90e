"""DuckDB SQL that states what each costing result holds, used to check the Spark plans.

The row definitions in ``costing_rows.sql`` are shared; each ``<name>.sql`` file beside
this module selects one result from them. The statements read tables registered under
their own names (``laser_jobs``, ``nest_lines``, ...).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
ROWS = "costing_rows"


# Results computed by a second job, checked by the statement of the result they equal:
# the streaming jobs end with their batch results, the merge with the cost sheet rows.
SAME_AS = {
    "ingest_job_logs": "job_store_rows",
    "stream_job_ingest": "job_store_rows",
    "validate_job_logs": "job_fault_reasons",
    "stream_job_validation": "job_fault_reasons",
    "stream_weekly_job_seconds": "weekly_job_seconds",
    "stream_laser_unit_cost": "laser_unit_cost",
    "cost_sheet_merge": "cost_sheet",
}
# Statements that stand alone rather than select from the shared row definitions.
STANDALONE = {"job_store_rows", "job_fault_reasons", "bom_explosion", "bom_cycles",
              "key_matches"}


def statements() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != ROWS)


def available() -> list[str]:
    """Result names that have a DuckDB statement."""
    own = [s for s in statements() if s not in SAME_AS.values() or s in ("cost_sheet",
           "weekly_job_seconds", "laser_unit_cost")]
    return sorted(set(own) | set(SAME_AS))


def check_sql(name: str) -> str:
    """The full DuckDB statement for result ``name``."""
    stem = SAME_AS.get(name, name)
    body = (HERE / f"{stem}.sql").read_text().strip()
    if stem in STANDALONE:
        return body + "\n"
    rows = (HERE / f"{ROWS}.sql").read_text()
    return f"WITH {rows.strip()}\n{body}\n"
