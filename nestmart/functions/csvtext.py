"""CSV rendering as column expressions, so exports build their lines on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(value: Column) -> Column:
    """One CSV field: NULL is empty; text with a comma, quote or line break is quoted."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*values: Column) -> Column:
    """Fields joined by commas."""
    return F.concat_ws(",", *[csv_field(v) for v in values])
