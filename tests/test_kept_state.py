"""Feeds stored as folders, late files, state kept between jobs, and long chains of links."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from twinmark.jobs import feed_jobs, runs, suggestions
from twinmark.operators import components, feed
from twinmark.sources import tables
from twinmark.sources.state_store import SuggestionStore

STREAMS = [
    feed_jobs.stream_feed_to_catalog,
    feed_jobs.stream_feed_quarantine,
    feed_jobs.stream_new_product_counts,
    feed_jobs.stream_duplicate_alerts,
]


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """The small tables, with the feed as a folder of three part files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(small_dir):
        if not name.startswith(tables.FEED):
            os.symlink(os.path.join(small_dir, name), folder / name)
    tables.read_feed(spark, small_dir).repartition(3).write.parquet(str(folder / f"{tables.FEED}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_a_feed_of_several_files(spark, small_dir, folder_dir, job):
    found = rows(job(spark, folder_dir))
    assert found and found == rows(job(spark, small_dir))


def test_jobs_go_on_from_kept_state(spark, small_dir, tmp_path):
    kept = str(tmp_path / "suggestions")
    date = dt.date(2025, 1, 1)
    runs.bootstrap_suggestions(spark, small_dir, date, kept)
    first = rows(runs.daily_suggestions(spark, small_dir, date, kept))
    assert rows(runs.daily_suggestions(spark, small_dir, date, kept)) == first
    runs.daily_suggestions(spark, small_dir, date + dt.timedelta(days=1), kept)
    assert SuggestionStore(spark, kept).published_run_ids() == [202501010, 202501011, 202501021]
    report = suggestions.suggestion_report(spark, small_dir, kept)
    assert report.count() >= suggestions.suggestion_report(spark, small_dir).count()


def test_restarted_stream_applies_nothing_twice(spark, small_dir, tmp_path):
    kept = str(tmp_path / "stream")
    first = rows(feed_jobs.stream_new_product_counts(spark, small_dir, kept))
    assert rows(feed_jobs.stream_new_product_counts(spark, small_dir, kept)) == first


def test_unreadable_run_table_is_an_error(spark, tmp_path):
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        SuggestionStore(spark, str(tmp_path)).published_run_ids()


def test_long_chain_settles_in_few_rounds(spark):
    links = spark.range(1000).select("id", (F.col("id") + 1).alias("next"))
    found = components.connected_components(links, max_rounds=13)
    assert found.count() == 1001 and found.agg(F.max("component")).first()[0] == 0


def test_components_with_hubs_and_odd_links(spark):
    links = [(5, 5), (None, 1), (9, 8), (8, 9), (8, 7)] + [(100, n) for n in range(101, 160)] + [(160, 159)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components.connected_components(table, rows_per_task=10).collect()}
    assert found == {7: 7, 8: 7, 9: 7} | {n: 100 for n in range(100, 161)}
