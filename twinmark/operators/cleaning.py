"""Repair the catalog columns that match keys are built from.

Exact keys miss duplicates whose category, gender or code marker was typed
differently. Cleaning gives each of them one spelling and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.sources import schemas


def clean_tags(tags: str | Column = "tags") -> Column:
    """``tags`` with every code marker spelled as the match key expects it.

    A tag counts as marked if it begins with the marker's word and colon in any
    case, spaces around it aside. Other tags stay as they are.
    """
    word = keys.CODE_MARKER.strip()

    def cleaned(tag: Column) -> Column:
        text = F.trim(tag)
        marked = F.lower(F.substring(text, 1, len(word))) == word.lower()
        code = F.trim(F.substr(text, F.lit(len(word) + 1)))
        return F.when(marked, F.concat(F.lit(keys.CODE_MARKER), code)).otherwise(tag)

    separator = keys.TAG_SEPARATOR
    return F.array_join(F.transform(F.split(tags, separator), cleaned), separator)


def spellings(products: DataFrame, column: str) -> DataFrame:
    """``(<column>, usual)``: each value of ``column`` and the spelling to use for it.

    Values that differ only in case and outer spaces are one value; the spelling
    of most products wins, ties take the smallest in binary order.
    """
    per_value = products.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    trimmed = per_value.withColumn("spelling", F.trim(column))
    per_spelling = trimmed.groupBy("spelling").agg(F.sum("n").alias("n"))
    usual = per_spelling.groupBy(F.upper("spelling").alias("folded")).agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("usual")
    )
    return trimmed.withColumn("folded", F.upper("spelling")).join(usual, "folded").select(column, "usual")


def clean_catalog(products: DataFrame, categories: DataFrame, genders: DataFrame) -> DataFrame:
    """``products`` with clean tags and the usual spelling of category and gender; NULL stays NULL.

    ``categories`` and ``genders`` come from :func:`spellings`. Read from written
    tables their sizes are known, and Spark broadcasts them only while they are small.
    """
    spelled = products
    for column, usual in (("category", categories), ("gender", genders)):
        spelled = spelled.join(usual, column, "left").withColumn(column, F.col("usual")).drop("usual")
    return spelled.withColumn("tags", clean_tags()).select(*schemas.PRODUCT_COLUMNS)
