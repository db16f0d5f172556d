"""Column expressions shared by the operators."""

from shelfwise.functions.columns import (
    BRAND_ATTR, GROUP_COVER_CID1, GROUP_COVER_ID, MISSING_VALUE, OTHER_VALUE, OTHER_VARIANT,
    SUBCATEGORY_ATTR, VIEW_SOURCES, channel_of, cover_of, money, money_sum, normalise_value,
    safe_div, trim_space, unit_hash,
)

__all__ = [
    "BRAND_ATTR", "GROUP_COVER_CID1", "GROUP_COVER_ID", "MISSING_VALUE", "OTHER_VALUE", "OTHER_VARIANT",
    "SUBCATEGORY_ATTR", "VIEW_SOURCES", "channel_of", "cover_of", "money", "money_sum", "normalise_value",
    "safe_div", "trim_space", "unit_hash",
]
