"""Jobs over the stored suggestions: reports, history and state checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from twinmark.jobs import DEFAULT_RUN_DATE, DEFAULT_T1, DEFAULT_T2
from twinmark.operators import quality, state
from twinmark.plans import suggest
from twinmark.sources import tables
from twinmark.sources.state_store import SuggestionStore


def _hm(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_headers(spark, tables_dir), tables.read_members(spark, tables_dir)


def _phm(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.read_products(spark, tables_dir), *_hm(spark, tables_dir))


def bootstrap_report(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Which products to merge and how large each group is: a bootstrap, reported without persisting."""
    products = tables.read_products(spark, tables_dir)
    planned = suggest.plan_bootstrap(products, tables.read_headers(spark, tables_dir), run_date)
    return state.suggestion_report(planned.headers, planned.members)


def suggestion_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored-suggestion report: title, member count and last update, newest first.

    With ``state_dir`` it includes the runs published there.
    """
    headers, members = _hm(spark, tables_dir)
    if state_dir:
        store = SuggestionStore(spark, state_dir, headers, members)
        headers, members = store.headers(), store.members()
    return state.suggestion_report(headers, members)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of stored runs: headers written, titles written again, member rows."""
    return state.run_history(*_hm(spark, tables_dir))


def header_member_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers paired with their member rows (inner pairing, a bag)."""
    pairs = state.header_member_pairs(*_hm(spark, tables_dir))
    return pairs.select(
        "id", "title", "header_updated_at", "product_id", "external_id", "member_deleted_at"
    )


def latest_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest header of every title, the one an upsert reuses."""
    return state.latest_header(tables.read_headers(spark, tables_dir))


def title_member_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member product rows per title across all its headers, as the report counts them."""
    return state.title_member_count(*_hm(spark, tables_dir))


def title_last_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest header update per title among headers with member rows."""
    return state.title_last_update(*_hm(spark, tables_dir))


def suggestion_report_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report with distinct products per title next to the inflated count."""
    return state.suggestion_report_distinct(*_hm(spark, tables_dir))


def upsert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report over consolidated state, counting each product once per title."""
    return state.upsert_report(*_hm(spark, tables_dir))


def suggestion_changes_between_runs(
    spark: SparkSession, tables_dir: str, t1: dt.datetime = DEFAULT_T1, t2: dt.datetime = DEFAULT_T2
) -> DataFrame:
    """Products that joined or left a title's group between two stored run times."""
    return state.suggestion_changes_between_runs(*_hm(spark, tables_dir), t1, t2)


def cross_title_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products stored under more than one distinct title."""
    return quality.cross_title_products(*_hm(spark, tables_dir))


def member_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far repeated appends inflate member counts, per title."""
    return quality.member_inflation(*_hm(spark, tables_dir))


def singleton_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers with exactly one distinct member product."""
    return quality.singleton_groups(*_hm(spark, tables_dir))


def headers_without_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers no member row references."""
    return quality.headers_without_members(*_hm(spark, tables_dir))


def repeated_header_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with more than one header."""
    return quality.repeated_header_titles(tables.read_headers(spark, tables_dir))


def stale_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows whose product is soft-deleted or missing."""
    return quality.stale_members(
        tables.read_products(spark, tables_dir), tables.read_members(spark, tables_dir)
    )


def moved_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members whose product now carries another key, or none."""
    return quality.moved_products(*_phm(spark, tables_dir))


def open_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored titles still carried by at least two live products."""
    return quality.open_suggestions(*_phm(spark, tables_dir))


def suggestion_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of duplicated live products that the stored suggestions cover."""
    return quality.suggestion_coverage(*_phm(spark, tables_dir))


def unsuggested_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated live products not stored under a header of their key."""
    return quality.unsuggested_duplicates(*_phm(spark, tables_dir))


def state_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations in the stored suggestion state, one row per problem."""
    return quality.state_validation(*_phm(spark, tables_dir))


def null_key_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live products whose key is NULL, with the first NULL input."""
    return quality.null_key_products(tables.read_products(spark, tables_dir))


def marker_missing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live products whose tags lack the exact code marker."""
    return quality.marker_missing_products(tables.read_products(spark, tables_dir))


def separator_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys built by more than one (code, category, gender) triple."""
    return quality.separator_collisions(tables.read_products(spark, tables_dir))


def gender_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-and-category pairs split only by gender case or trailing spaces."""
    return quality.gender_case_variants(tables.read_products(spark, tables_dir))

