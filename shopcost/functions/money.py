"""Quantity repairs and cost arithmetic shared by every process."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopcost.config import HARDWARE_CATEGORIES


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_quantity(qty: Column | str) -> Column:
    """A quantity below 1, or missing, counts as 1."""
    qty = _c(qty)
    return F.when(qty >= 1, qty).otherwise(F.lit(1)).cast("bigint")


def repair_done_qty(done_qty: Column | str, required_qty: Column | str) -> Column:
    """A bending count of exactly 0 becomes the required quantity (at least 1).

    Null and negative counts are left as they are.
    """
    done_qty = _c(done_qty)
    return F.when(done_qty == 0, floor_quantity(required_qty)).otherwise(done_qty).cast("bigint")


def pro_rata(pool: Column | str, weight: Column | str, total: Column | str) -> Column:
    """A weight's share of a pool: pool * weight / total; a zero total gives null."""
    return F.try_divide(_c(pool) * _c(weight), _c(total))


def sum0(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(_c(c)), F.lit(0.0))


def extend(unit_cost: Column | str, required_qty: Column | str) -> Column:
    """Cost per product unit: unit cost times the parts needed, when that count is above 0."""
    unit_cost, required_qty = _c(unit_cost), _c(required_qty)
    return F.when(required_qty > 0, unit_cost * required_qty).otherwise(unit_cost)


def material_line_cost(product_category: Column | str, hardware_price: Column | str,
                       qty: Column | str, sheet_price: Column | str,
                       total_weight: Column | str,
                       hardware_categories: tuple[str, ...] = HARDWARE_CATEGORIES) -> Column:
    """Hardware is priced per piece, everything else by the kilogram of total weight."""
    category = _c(product_category)
    return F.when(category.isin(*hardware_categories), _c(hardware_price) * _c(qty)) \
        .otherwise(_c(sheet_price) * _c(total_weight))
