"""Names for helper columns that the input does not have."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each made longer until no column of ``docs`` is called so."""
    taken, found = {column.lower() for column in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
