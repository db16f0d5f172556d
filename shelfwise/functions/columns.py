"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute names and placeholder values used by the feature rules:
# the brand attribute, the "missing" and "other" fill values, the variant
# spelling of "other" that is folded into the canonical one, and the
# attribute that defines sub-categories.
BRAND_ATTR = "品牌"
MISSING_VALUE = "缺失"
OTHER_VALUE = "其它"
OTHER_VARIANT = "其他"
SUBCATEGORY_ATTR = "功能"

# The five top-level category codes that together form the fixed halo
# cover 'G'; any other top-level category is its own cover.
GROUP_COVER_ID = "G"
GROUP_COVER_CID1 = ("1100", "1137", "1174", "1211", "1248")

# Page-view entry codes that count as product views.
VIEW_SOURCES = ("1", "13", "8", "311210")

# Channel codes: 10 is first-party stock, 1-9 marketplace shops.
SELF_CODE = 10


def channel_of(code: Column) -> Column:
    """'self' for code 10, 'pop' for 1-9, 'other' for anything else."""
    return (F.when(code == SELF_CODE, F.lit("self"))
            .when(code.between(1, 9), F.lit("pop"))
            .otherwise(F.lit("other")))


def cover_of(cid1: Column, group_cid1: tuple[str, ...] = GROUP_COVER_CID1,
             group_id: str = GROUP_COVER_ID) -> Column:
    """Halo cover of a top-level category."""
    return F.when(cid1.isin(*group_cid1), F.lit(group_id)).otherwise(cid1)


def normalise_value(value: Column) -> Column:
    """Fold an attribute value to its comparable form.

    The variant spelling of "other" becomes the canonical one (whole value
    only), everything up to and including the last ``#$`` is removed, and
    only the text before the first ``/`` is kept.  Case and white space are
    left alone.
    """
    folded = F.when(value == F.lit(OTHER_VARIANT), F.lit(OTHER_VALUE)).otherwise(value)
    stripped = F.regexp_replace(folded, r"(?s)^.*#\$", "")
    return F.substring_index(stripped, "/", 1)


def money(col: Column | str) -> Column:
    """A money amount as an exact decimal, so sums do not depend on order."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(20,2)")


def money_sum(col: Column | str) -> Column:
    """Exact sum of money amounts, returned as a double."""
    return F.sum(money(col)).cast("double")


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) that depends only on ``key`` and ``seed``.

    Used for reproducible splits: the same key always lands on the same
    side whatever the partitioning or the order of rows.
    """
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(num, den)


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space (ASCII and ideographic)."""
    return F.regexp_replace(col, r"^[\s　]+|[\s　]+$", "")
