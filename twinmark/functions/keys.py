"""Match-key expressions.

A product's match key is ``UPPER(code)-UPPER(category)-gender`` where ``code``
is the text after the last code marker in the comma-separated ``tags`` up to
the next comma. Every function here returns a ``Column`` built from Spark
built-ins only, so the key is evaluated inside whole-stage codegen and never
crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag prefix that introduces a product code; matched exactly, case and space included.
CODE_MARKER = "ProductID: "
# Separator between tags inside the ``tags`` text.
TAG_SEPARATOR = ","
# Separator placed between code, category and gender in the match key.
KEY_SEPARATOR = "-"
# Collation used when keys are matched case- and accent-insensitively.
CI_AI_COLLATION = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_code(tags: str | Column = "tags", marker: str = CODE_MARKER) -> Column:
    """Code carried by ``tags``: text after the last ``marker`` up to the next comma.

    Without the marker the first tag stands in as the code. Nothing is trimmed
    and the marker may sit inside a longer word. NULL tags give NULL.
    """
    after_marker = F.substring_index(_col(tags), marker, -1)
    return F.substring_index(after_marker, TAG_SEPARATOR, 1)


def strict_tag_code(tags: str | Column = "tags", marker: str = CODE_MARKER) -> Column:
    """Like :func:`tag_code`, but NULL when ``tags`` does not carry the marker."""
    t = _col(tags)
    return F.when(F.instr(t, marker) > 0, tag_code(t, marker))


def key_prefix(code: Column, category: str | Column = "category") -> Column:
    """``UPPER(code)-UPPER(category)``: the match key without its gender part."""
    return F.concat(F.upper(code), F.lit(KEY_SEPARATOR), F.upper(_col(category)))


def match_key(
    tags: str | Column = "tags",
    category: str | Column = "category",
    gender: str | Column = "gender",
    marker: str = CODE_MARKER,
    require_marker: bool = False,
) -> Column:
    """The match key ``UPPER(code)-UPPER(category)-gender``.

    ``concat`` (not ``concat_ws``) keeps the key NULL when any part is NULL.
    Gender keeps its case and nothing is trimmed. With ``require_marker`` a
    product whose tags lack the marker gets a NULL key instead of its first tag.
    """
    code = strict_tag_code(tags, marker) if require_marker else tag_code(tags, marker)
    return F.concat(key_prefix(code, category), F.lit(KEY_SEPARATOR), _col(gender))


def null_key_cause(
    tags: str | Column = "tags",
    category: str | Column = "category",
    gender: str | Column = "gender",
) -> Column:
    """First NULL input of the key, in the order tags, category, gender; else NULL."""
    return (
        F.when(_col(tags).isNull(), F.lit("tags"))
        .when(_col(category).isNull(), F.lit("category"))
        .when(_col(gender).isNull(), F.lit("gender"))
    )


def collated(c: str | Column, collation: str = CI_AI_COLLATION) -> Column:
    """``c`` under a case- and accent-insensitive collation, for grouping and joins."""
    return F.collate(_col(c), collation)
