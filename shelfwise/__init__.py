"""Retail assortment analytics on Spark.

From order lines, page views, product attributes and a profit ledger the
package computes which products and brands substitute for one another,
how much other spending each product holds in place (its halo), which
marketplace shops resemble each other and what a product not yet stocked
is likely to earn, and joins sales, loyalty and margin into one table per
category.  Every operator is a DataFrame transformation (or a Spark ML
fit) that handles all categories of a run in one plan.
"""

__version__ = "0.1.0"
