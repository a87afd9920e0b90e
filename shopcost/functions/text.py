"""Text rules: product numbers from part numbers and standard times parsed from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def part_prefix(part_no: Column | str) -> Column:
    """Text before the first hyphen, or the whole part number when it has none.

    Part numbers are ``PRODUCT-NN`` or the product number itself, so the prefix is the
    product a part belongs to when the routing gives no parent. ``'-1'`` gives ``''``.
    """
    return F.substring_index(_c(part_no), "-", 1)


INTEGER_TEXT = r"^[+-]?[0-9]+$"


def std_minutes_valid(std_time: Column | str) -> Column:
    """True when the text, trimmed of spaces, is an optional sign and ASCII digits only."""
    trimmed = F.trim(_c(std_time))
    return F.coalesce(trimmed.rlike(INTEGER_TEXT) & trimmed.try_cast("bigint").isNotNull(),
                      F.lit(False))


def std_minutes(std_time: Column | str) -> Column:
    """Standard minutes per unit: the integer in the text, or 0 when it is not one.

    Empty text, 'tbd', decimals such as '7.5' and full-width digits all give 0.
    """
    trimmed = F.trim(_c(std_time))
    return F.when(std_minutes_valid(std_time), trimmed.try_cast("bigint")).otherwise(F.lit(0)) \
        .cast("bigint")
