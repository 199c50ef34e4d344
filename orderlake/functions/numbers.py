"""Decimal arithmetic and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal_text(c: Column) -> Column:
    """Decimal as text in plain notation without trailing zeros (``12.50`` -> ``12.5``)."""
    s = c.cast("decimal(38,10)").cast("string")
    s = F.when(F.instr(s, ".") > 0, F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)
    return F.when(c == 0, F.lit("0")).otherwise(s)


def euro(c: Column, missing: str = "N/D") -> Column:
    """Amount as euros with two decimals, rounded half away from zero."""
    txt = F.format_number(F.round(c.cast("decimal(38,10)"), 2), 2)
    plain = F.regexp_replace(txt, ",", "")
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.concat(F.lit("€"), plain))


def plain_double_text(c: Column) -> Column:
    """Double as text that reads back as the same double: plain notation where 18 decimals hold it."""
    shortest = c.cast("string")
    wide = shortest.try_cast("decimal(38,18)")
    return (F.when(c == 0, F.lit("0"))
            .when(wide.cast("double") == c, F.regexp_replace(wide.cast("string"), r"\.?0+$", ""))
            .otherwise(shortest))
