"""Names for columns that are joined to a table of the user's."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores behind it as no column of ``df`` bears."""
    taken, tail = {column.lower() for column in df.columns}, "_"
    while any(f"{name}{tail}".lower() in taken for name in names):
        tail += "_"
    return [f"{name}{tail}" for name in names]
