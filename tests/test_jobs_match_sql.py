"""Every job that has reference SQL returns the same rows as DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import inspect
import os

import pytest

from differential import assert_same_bag
from twinmark.jobs import detection, feed_jobs, has_reference_sql, profiles, reference_sql, runs, suggestions

MODULES = [detection, runs, suggestions, profiles, feed_jobs]


def jobs_with_sql():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and has_reference_sql(name):
                found.append((name, fn))
    return sorted(found)


JOBS = jobs_with_sql()


def test_every_sql_file_has_a_job():
    sql_files = {
        f[:-4] for f in os.listdir(os.path.dirname(detection.__file__)) if f.endswith(".sql")
    }
    assert sql_files == {name for name, _ in JOBS}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_matches_reference_sql(spark, name, job, folder):
    from conftest import tables_root

    tables_dir = os.path.join(tables_root(), folder)
    assert_same_bag(job(spark, tables_dir), tables_dir, reference_sql(name))
