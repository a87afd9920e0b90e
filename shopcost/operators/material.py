"""Material costing: price the accounting bill of materials by piece or by weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.functions.money import material_line_cost, sum0
from shopcost.sources.tables import MATERIAL_COLUMNS


def material_line_costs(material: DataFrame, hardware: DataFrame, sheet: DataFrame
                        ) -> DataFrame:
    """Each BOM line with its piece and weight prices and its line cost.

    A component listed twice with equal prices is charged once (the repeated line is
    removed); listed with two different prices, both lines stay and both are charged.
    """
    hw = hardware.select(F.col("component_name").alias("hw_name"), "hardware_price").distinct()
    sp = sheet.select(F.col("product_category").alias("sp_category"), "sheet_price").distinct()
    priced = (material.join(hw, material["component_name"].eqNullSafe(hw["hw_name"]), "left")
              .join(sp, material["product_category"].eqNullSafe(sp["sp_category"]), "left")
              .select(*MATERIAL_COLUMNS, "hardware_price", "sheet_price")
              .distinct())
    return priced.withColumn("line_cost", material_line_cost(
        "product_category", "hardware_price", "qty", "sheet_price", "total_weight"))


def material_cost(lines: DataFrame) -> DataFrame:
    """Material cost per (product, category); lines with a null category drop out."""
    return (lines.filter(F.col("parent_no").isNotNull() & F.col("parent_category").isNotNull())
            .groupBy("parent_no", "parent_category")
            .agg(sum0("line_cost").alias("material_cost")))


def first_material_line_per_parent(material: DataFrame) -> DataFrame:
    """The line with the smallest item number of each product (nulls last).

    A minimum over a struct is an ordinary aggregate with a map-side partial step, so a
    product with very many lines does not land whole in one task.
    """
    first = F.min(F.struct(F.col("item_no").isNull().alias("no_item"), "item_no",
                           "component_name", "parent_category")).alias("first")
    return (material.filter(F.col("parent_no").isNotNull()).groupBy("parent_no").agg(first)
            .select("parent_no", "first.item_no", "first.component_name",
                    "first.parent_category"))
