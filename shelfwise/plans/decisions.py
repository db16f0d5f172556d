"""Jobs for assortment decisions: what can go, what shoppers hold on to, what to list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import SUBCATEGORY_ATTR, money_sum
from shelfwise.operators import decision_tree as dt
from shelfwise.operators import delisting as de
from shelfwise.operators import selection as ut
from shelfwise.operators import switching as sw
from shelfwise.plans.jobs import selection_parts
from shelfwise.plans.run import Run
from shelfwise.sources.storage import materialize


def _sold(r: Run) -> DataFrame:
    return sw.sold_lines(r.table("order_lines"), r.table("skus"), r.start, r.end)


def delisting_plan(spark, tables_dir) -> DataFrame:
    """The order in which each category's products can go, and what each step loses."""
    r = Run(spark, tables_dir)
    matrix = materialize(sw.eligible_order_switching(_sold(r), r.start))
    sales = sw.usable_lines(_sold(r)).groupBy("cid3", "sku_id").agg(money_sum("gross").alias("sales"))
    return de.delisting_plan(matrix, sales)


def customer_decision_tree(spark, tables_dir) -> DataFrame:
    """The attributes that shoppers of each category hold on to, from the most to the least binding."""
    r = Run(spark, tables_dir)
    matrix = materialize(sw.eligible_order_switching(_sold(r), r.start))
    return dt.decision_tree(matrix, ut.latest_attributes(r.table("sku_attributes")))


def subcategory_selection_table(spark, tables_dir, attr_name: str = SUBCATEGORY_ATTR) -> DataFrame:
    """What an assortment decision needs of each candidate, per sub-category that one attribute's values define."""
    r = Run(spark, tables_dir)
    universe, diagonals, rates = selection_parts(r)
    attributes = r.table("sku_attributes")
    at_end = lambda name: r.table(name).filter(F.col("dt") == F.lit(r.end)).dropDuplicates(["sku_id"])
    return ut.subcategory_selection_table(
        ut.subcategory_products(universe, attributes, attr_name), ut.net_sales(r.table("order_lines"), r.start, r.end),
        at_end("sales_forecast"), ut.latest_attributes(attributes), at_end("skus"), diagonals.filter(F.col("source") == "observed"),
        diagonals.filter(F.col("source") == "predicted"), rates, r.start, r.end)
