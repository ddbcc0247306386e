"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the catalog tables as ``<name>.parquet``. Parameters
that a job needs (run date, cut-off times, ``k``) default to the module
constants below and can be passed explicitly. Jobs that write state put it
in a fresh folder under the session's shared checkpoint folder and return
what they read back.

Reference SQL for the same results (DuckDB dialect, the tables registered as
views under their names) sits beside this module as ``<job>.sql``; see
:func:`reference_sql`.
"""

from __future__ import annotations

import datetime as dt
import string
from importlib import resources

# Run date used when a job is called without one: the day after the catalog
# snapshot's listing span, so the daily window is its last day.
DEFAULT_RUN_DATE = dt.date(2025, 1, 1)
# Two stored-run times compared by the membership-change job.
DEFAULT_T1 = dt.datetime(2024, 7, 1, 0, 0, 0)
DEFAULT_T2 = dt.datetime(2025, 1, 1, 0, 0, 0)
# Wall-clock time of the catalog view used to re-run a past day.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 5, 0)
# First and last date of the default backfill range.
DEFAULT_BACKFILL_FIRST = dt.date(2024, 12, 29)
DEFAULT_BACKFILL_LAST = dt.date(2025, 1, 1)
# First and last date of the duplicate backlog: the catalog snapshot's listing span.
DEFAULT_BACKLOG_FIRST = dt.date(2023, 1, 1)
DEFAULT_BACKLOG_LAST = dt.date(2024, 12, 31)
# Number of keys in the hottest-keys report.
DEFAULT_TOP_K = 20


def sql_parameters() -> dict[str, str]:
    """Values substituted for ``$name`` placeholders in the reference SQL files."""
    prev = DEFAULT_RUN_DATE - dt.timedelta(days=1)
    return {
        "run_date": DEFAULT_RUN_DATE.isoformat(),
        "window_start": prev.isoformat(),
        "run_ts": f"{DEFAULT_RUN_DATE.isoformat()} 00:05:00",
        "t1": DEFAULT_T1.isoformat(sep=" "),
        "t2": DEFAULT_T2.isoformat(sep=" "),
        "as_of": DEFAULT_AS_OF.isoformat(sep=" "),
        "top_k": str(DEFAULT_TOP_K),
        "backfill_first": DEFAULT_BACKFILL_FIRST.isoformat(),
        "backfill_last": DEFAULT_BACKFILL_LAST.isoformat(),
        "backlog_first": DEFAULT_BACKLOG_FIRST.isoformat(),
        "backlog_last": DEFAULT_BACKLOG_LAST.isoformat(),
    }


def reference_sql(name: str) -> str:
    """The DuckDB reference query ``<name>.sql`` with default parameters filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return string.Template(text).substitute(sql_parameters())


def has_reference_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
