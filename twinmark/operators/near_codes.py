"""Products whose codes differ by one typing slip.

Codes are compared without the spaces around them. Two codes that differ in one
replaced character are equal once that character is cut out of both; if one has a
character more, cutting it out gives the other. So every code is listed once under
hashes of itself and of its different forms with one character cut out, and an
equality join of this list with itself finds all close pairs without comparing every
code with every other. Both sides of the join read the same shuffled list. The
distance of each pair found is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.operators import catalog


def code_counts(products: DataFrame) -> DataFrame:
    """``(category_key, gender, code, products)`` of live products with a marked, non-blank code."""
    return (
        catalog.live(products)
        .select(
            F.upper("category").alias("category_key"), "gender", F.upper(keys.strict_tag_code()).alias("code")
        )
        .where(F.col("category_key").isNotNull() & F.col("gender").isNotNull() & (F.trim("code") != ""))
        .groupBy("category_key", "gender", "code")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def _forms(text: Column) -> Column:
    """``text`` itself and its different forms with one character cut out."""

    def cut(place: Column) -> Column:
        return F.concat(text.substr(F.lit(1), place - 1), text.substr(place + 1, F.length(text)))

    return F.array_distinct(F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.length(text)), cut)))


def near_code_twins(products: DataFrame) -> DataFrame:
    """``(category_key, gender, code_a, code_b, distance, products_a, products_b)``, each pair once.

    ``distance`` is 0 for codes that differ only in spaces around them, and 1
    for one character inserted, deleted or replaced.
    """
    form = F.explode(_forms(F.trim("code"))).alias("text")
    listed = code_counts(products).select("*", form).select(
        F.xxhash64("category_key", "gender", "text").alias("form"), "category_key", "gender", "code", "products"
    )
    a, b = listed.alias("a"), listed.alias("b")
    pairs = a.join(b, ["form", "category_key", "gender"]).where(F.col("a.code") < F.col("b.code"))
    found = pairs.select(
        "category_key",
        "gender",
        F.col("a.code").alias("code_a"),
        F.col("b.code").alias("code_b"),
        F.levenshtein(F.trim("a.code"), F.trim("b.code"), 1).alias("distance"),
        F.col("a.products").alias("products_a"),
        F.col("b.products").alias("products_b"),
    )
    # A pair can share several forms, and forms cut at different places belong to codes further apart.
    return found.where(F.col("distance") >= 0).distinct()
