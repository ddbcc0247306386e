"""Checks of the stored suggestions against the catalog, and of the catalog's own dirt.

Every operator here is an aggregation or a join on a key that includes the
product id, or a salted join on the header id, so none gathers the hot key or
the hot header in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.operators import catalog, detect, skew, state
from twinmark.operators.state import PDID

# Rows that one task of the state validation sorts or counts at once.
VALIDATED_ROWS_PER_TASK = 500_000


def null_key_products(products: DataFrame) -> DataFrame:
    """``(id, created_at, cause)``: live products whose key is NULL, and the first NULL input."""
    rows = catalog.with_key(catalog.live(products)).where(F.col("group_title").isNull())
    return rows.select("id", "created_at", keys.null_key_cause().alias("cause"))


def marker_missing_products(products: DataFrame) -> DataFrame:
    """``(id, code, near_marker, group_title)``: live products whose tags lack the exact marker."""
    rows = catalog.with_key(catalog.live(products)).where(
        F.col("tags").isNotNull() & (F.instr(F.col("tags"), keys.CODE_MARKER) == 0)
    )
    near = F.instr(F.lower(F.col("tags")), "productid:") > 0
    return rows.select("id", keys.tag_code().alias("code"), near.alias("near_marker"), "group_title")


def _triples(products: DataFrame) -> DataFrame:
    code = keys.tag_code()
    return catalog.with_key(catalog.live(products)).where(F.col("group_title").isNotNull()).select(
        "group_title",
        F.upper(code).alias("code_u"),
        F.upper(F.col("category")).alias("category_u"),
        "gender",
    )


def separator_collisions(products: DataFrame) -> DataFrame:
    """``(group_title, triples, products)``: keys built by more than one (code, category, gender)."""
    per_triple = _triples(products).groupBy("group_title", "code_u", "category_u", "gender").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_triple.groupBy("group_title")
        .agg(F.count(F.lit(1)).alias("triples"), F.sum("n").cast("long").alias("products"))
        .where(F.col("triples") >= 2)
    )


def gender_case_variants(products: DataFrame) -> DataFrame:
    """``(prefix, gender_norm, spellings, products)``: classes split only by gender case or trailing spaces."""
    rows = _triples(products).select(
        F.concat("code_u", F.lit(keys.KEY_SEPARATOR), "category_u").alias("prefix"),
        "gender",
        F.rtrim(F.lower(F.col("gender"))).alias("gender_norm"),
    )
    per_spelling = rows.groupBy("prefix", "gender_norm", "gender").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("prefix", "gender_norm")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("products"))
        .where(F.col("spellings") >= 2)
    )


def singleton_groups(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(id, title, product_id)``: headers whose members hold exactly one distinct product."""
    per_header = (
        members.where(F.col("product_id").isNotNull())
        .groupBy(PDID)
        .agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
    )
    return headers.join(per_header, headers["id"] == per_header[PDID]).select(
        "id", "title", F.col("lo").alias("product_id")
    )


def headers_without_members(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(id, title, created_at)``: headers no member row references."""
    referenced = members.select(F.col(PDID).alias("id")).distinct()
    return headers.join(referenced, "id", "left_anti").select("id", "title", "created_at")


def repeated_header_titles(headers: DataFrame) -> DataFrame:
    """``(title, headers, first_created, last_created)``: titles with more than one header."""
    return (
        headers.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("headers") >= 2)
    )


def cross_title_products(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(product_id, titles, headers)``: products stored under more than one distinct title."""
    rows = members.where(F.col("product_id").isNotNull()).select(PDID, "product_id").distinct()
    paired = state.with_header_columns(rows, headers, "product_id")
    return (
        paired.groupBy("product_id")
        .agg(F.count_distinct("title").alias("titles"), F.count(F.lit(1)).alias("headers"))
        .where(F.col("titles") >= 2)
    )


def member_inflation(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(title, rows, distinct_products, ratio)``: titles whose stored rows repeat products."""
    rows = state.title_member_count(headers, members).withColumnRenamed("n", "rows")
    distinct = state.title_products(headers, members).groupBy("title").agg(
        F.count(F.lit(1)).alias("distinct_products")
    )
    return (
        rows.join(distinct, "title")
        .where(F.col("rows") > F.col("distinct_products"))
        .select(
            "title", "rows", "distinct_products",
            (F.col("rows") / F.col("distinct_products")).cast("double").alias("ratio"),
        )
    )


def stale_members(products: DataFrame, members: DataFrame) -> DataFrame:
    """``(product_duplicate_id, product_id, state, product_deleted_at)``: members of deleted or missing products."""
    rows = members.where(F.col("product_id").isNotNull()).select(PDID, "product_id").distinct()
    p = products.select(F.col("id").alias("product_id"), F.col("deleted_at").alias("product_deleted_at"),
                        F.lit(True).alias("_known"))
    joined = rows.join(p, "product_id", "left")
    return joined.where(F.col("_known").isNull() | F.col("product_deleted_at").isNotNull()).select(
        PDID,
        "product_id",
        F.when(F.col("_known").isNull(), F.lit("missing")).otherwise(F.lit("deleted")).alias("state"),
        "product_deleted_at",
    )


def moved_products(products: DataFrame, headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(title, product_id, current_title)``: stored products whose current key differs from the title."""
    pairs = state.title_products(headers, members)
    current = catalog.match_keys(products).select(
        F.col("id").alias("product_id"), F.col("group_title").alias("current_title")
    )
    joined = pairs.join(current, "product_id")
    return joined.where(
        F.col("current_title").isNull() | (F.col("current_title") != F.col("title"))
    ).select("title", "product_id", "current_title")


def open_suggestions(products: DataFrame, headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(title, live_now, stored, stored_live)``: stored titles still carried by two live products.

    Titles come from every header/member pair, also pairs whose product id is
    NULL, so a title can show ``stored = 0``.
    """
    keyed = detect.live_keyed(products)
    live_now = keyed.groupBy("group_title").agg(F.count(F.lit(1)).alias("live_now")).where(
        F.col("live_now") >= 2
    )
    paired_titles = state.title_member_count(headers, members).select("title")
    pairs = state.title_products(headers, members)
    stored = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("stored"))
    stored_live = (
        pairs.join(
            keyed.select(F.col("group_title").alias("title"), F.col("id").alias("product_id")),
            ["title", "product_id"],
            "left_semi",
        )
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("stored_live"))
    )
    return (
        paired_titles.join(live_now.withColumnRenamed("group_title", "title"), "title")
        .join(stored, "title", "left")
        .join(stored_live, "title", "left")
        .select(
            "title",
            "live_now",
            F.coalesce("stored", F.lit(0)).alias("stored"),
            F.coalesce("stored_live", F.lit(0)).alias("stored_live"),
        )
    )


def duplicated_live(products: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Live keyed rows whose key is carried by at least two live products (any date)."""
    keyed = detect.live_keyed(products)
    counts = keyed.groupBy("group_title").agg(F.count(F.lit(1)).alias("n_all"))
    selected = counts.where(F.col("n_all") >= 2).select("group_title")
    return detect.expand_members(keyed, selected, counts, "left_semi", rows_per_task)


def _stored_pairs(headers: DataFrame, members: DataFrame) -> DataFrame:
    return state.title_products(headers, members).select(
        F.col("title").alias("group_title"), F.col("product_id").alias("id")
    )


def suggestion_coverage(products: DataFrame, headers: DataFrame, members: DataFrame) -> DataFrame:
    """One row: duplicated live products, how many are stored under their own key, and the share."""
    dup = duplicated_live(products).withColumn("_one", F.lit(1))
    covered = dup.join(_stored_pairs(headers, members).withColumn("_covered", F.lit(1)),
                       ["group_title", "id"], "left")
    totals = covered.agg(
        F.count(F.lit(1)).alias("duplicated"),
        F.count("_covered").alias("covered"),
    )
    return totals.select(
        "duplicated",
        "covered",
        (F.col("duplicated") - F.col("covered")).alias("uncovered"),
        F.when(F.col("duplicated") > 0, F.col("covered") / F.col("duplicated")).cast("double").alias("coverage"),
    )


def unsuggested_duplicates(products: DataFrame, headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(group_title, product_id, created_at)``: duplicated live products not stored under their key."""
    dup = duplicated_live(products)
    missing = dup.join(_stored_pairs(headers, members), ["group_title", "id"], "left_anti")
    return missing.select("group_title", F.col("id").alias("product_id"), "created_at")


def _tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def state_validation(
    products: DataFrame, headers: DataFrame, members: DataFrame, rows_per_task: int = VALIDATED_ROWS_PER_TASK
) -> DataFrame:
    """``(rule, header_id, product_id)``: one row per problem in the stored state.

    Ids shrink to a few bytes when they are shuffled, so partitions of a fixed size
    would hold many millions of them. The tasks are therefore dealt by row count, and
    the memory of one does not grow with the state.
    """
    spark = members.sparkSession
    n_products, n_headers, n_members = products.count(), headers.count(), members.count()
    member_tasks = _tasks_for(spark, n_members + n_headers, rows_per_task)
    product_tasks = _tasks_for(spark, n_members + n_products, rows_per_task)
    counts = members.groupBy(PDID).agg(F.count(F.lit(1)).alias("_n"))
    hot = skew.hot_key_salts(counts, PDID, "_n", rows_per_task=rows_per_task)
    row_key = F.xxhash64(*[F.col(c) for c in members.columns])
    orphans = skew.salted_join(
        members.withColumn("_row", row_key), headers.select(F.col("id").alias(PDID)), PDID, hot, "_row",
        "left_anti", member_tasks,
    ).select(F.lit("orphan_member").alias("rule"), F.col(PDID).alias("header_id"), "product_id")
    null_product = members.where(F.col("product_id").isNull()).select(
        F.lit("null_product").alias("rule"), F.col(PDID).alias("header_id"), "product_id"
    )
    unknown = (
        members.where(F.col("product_id").isNotNull())
        .repartition(product_tasks, "product_id")
        .join(products.select(F.col("id").alias("product_id")).repartition(product_tasks, "product_id"), "product_id", "left_anti")
        .select(F.lit("unknown_product").alias("rule"), F.col(PDID).alias("header_id"), "product_id")
    )
    repeated = (
        members.repartition(member_tasks, *members.columns)
        .groupBy(*members.columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") > 1)
        .select(
            F.lit("repeated_member").alias("rule"),
            F.col(PDID).alias("header_id"),
            "product_id",
            F.explode(F.sequence(F.lit(2), F.col("_c"))).alias("_copy"),
        )
        .drop("_copy")
    )
    titles = headers.select("title", "id").repartition(_tasks_for(spark, n_headers, rows_per_task), "title")
    first_ids = titles.groupBy("title").agg(F.min("id").alias("_first"))
    repeated_title = (
        titles.join(first_ids, "title")
        .where(F.col("id") > F.col("_first"))
        .select(
            F.lit("repeated_title").alias("rule"),
            F.col("id").alias("header_id"),
            F.lit(None).cast("long").alias("product_id"),
        )
    )
    return orphans.unionByName(null_product).unionByName(unknown).unionByName(repeated).unionByName(
        repeated_title
    )
