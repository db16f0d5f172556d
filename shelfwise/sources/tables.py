"""Declared schemas of the input tables and a checked reader.

Every input is read with its declared schema, so a missing or retyped
column fails on entry instead of deep inside a plan, and Spark never has
to infer anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("cid1", S), ("cid1_name", S), ("cid2", S), ("cid2_name", S),
                          ("cid3", S), ("cid3_name", S)),
    "brands": _schema(("brand_id", L), ("brand_name", S)),
    "brand_map": _schema(("standard_name", S), ("competitor_name", S), ("status", I),
                         ("cid3", S), ("dt", DATE)),
    "shops": _schema(("shop_id", L), ("shop_name", S), ("shop_url", S), ("main_cid1", S),
                     ("listed", B), ("dt", DATE)),
    "skus": _schema(("sku_id", L), ("sku_name", S), ("spu_id", L), ("shop_id", L),
                    ("channel_code", I), ("status", I), ("weight", D), ("cid1", S),
                    ("cid2", S), ("cid3", S), ("dt", DATE)),
    "sku_attributes": _schema(("sku_id", L), ("attr_name", S), ("attr_value", S),
                              ("web_id", I), ("seq", L)),
    "order_lines": _schema(("user_id", L), ("parent_order_id", L), ("order_id", L),
                           ("sku_id", L), ("order_ts", TS), ("qty", D), ("gross", D),
                           ("net", D), ("valid", B), ("shop_id", L), ("cid1", S),
                           ("cid3", S), ("dt", DATE)),
    "page_views": _schema(("user_id", L), ("session_id", S), ("source", S), ("sku_id", L),
                          ("shop_id", L), ("view_ts", TS), ("cid1", S), ("cid2", S),
                          ("cid3", S), ("dt", DATE)),
    "profit_ledger": _schema(("sku_id", L), ("cid3", S), ("cid3_name", S), ("dt", DATE),
                             ("gmv", D), ("net_profit", D), ("purchase_cost", D),
                             ("delivery_cost", D), ("promo_cost", D),
                             ("platform_income", D), ("other_cost", D)),
    "shop_sales": _schema(("shop_id", L), ("cid1", S), ("cid3", S), ("brand_id", L),
                          ("gmv", D), ("dt", DATE)),
    "sku_matches": _schema(("dt", DATE), ("sku_id_1", L), ("spu_id_1", L), ("shop_id_1", L),
                           ("shop_name_1", S), ("sku_id_2", L), ("spu_id_2", L),
                           ("shop_id_2", L), ("shop_name_2", S)),
    "candidates": _schema(("web_id", I), ("sku_id", L), ("sku_name", S), ("cid3", S),
                          ("price", D), ("status", I), ("dt", DATE), ("seq", L)),
    "halo_components": _schema(("sku_id", L), ("old_user_halo_outside", D),
                               ("old_user_new_halo_within", D), ("new_user_halo_outside", D),
                               ("new_user_halo_within", D), ("dt", DATE)),
    "sales_forecast": _schema(("sku_id", L), ("predicted_sales", D), ("dt", DATE)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, if ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
    return df
