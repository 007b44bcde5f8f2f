"""DuckDB statements of what the batch jobs return, as an independent check of the Spark jobs.

Each `sql/<job>.sql` file is a SELECT over the CTEs of `sql/typed_streams.sql`,
which decodes the landed logs again in DuckDB.  The tables are expected as
DuckDB views named after them (position_log, status_log, status_requests,
depots).  DuckDB's JSON reader and Spark's VARIANT parser disagree on a few
non-standard inputs (NaN, duplicate keys, text after the value), so these
statements state the jobs only for logs without such payloads.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def statement(job: str) -> str:
    """The full DuckDB statement for one job."""
    prelude = (SQL_DIR / "typed_streams.sql").read_text()
    return prelude + "\n" + (SQL_DIR / f"{job}.sql").read_text()


def jobs() -> list[str]:
    """The jobs that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "typed_streams")
