"""The product and event feed layouts: which cell feeds which attribute.

A layout is rule data, not code: each entry names a feed column, its 1-based
position, the attribute it feeds and the role of the cell (the attribute's
``id`` or its ``label``). Ingest builds one projection from these rows, so
adding a column rule never adds a join or a pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CellRule:
    position: int
    column: str
    attr_cd: str | None
    role: str | None  # "id" or "label"; None when the cell feeds no attribute


# The product feed's 26 text cells in file order, with the attribute each
# feeds and its role. Pairs give an attribute an id and a label; the gender
# code and gender label are one attribute; new_used_kbn is a code (an id);
# image_list feeds no attribute.
PRODUCT_LAYOUT: tuple[CellRule, ...] = (
    CellRule(1, "gp_cd", "GP_CD", "label"),
    CellRule(2, "product_cd", "PRODUCT_CD", "label"),
    CellRule(3, "product_management_cd", "PRODUCT_MANAGEMENT_CD", "label"),
    CellRule(4, "category_1_id", "CATEGORY_1", "id"),
    CellRule(5, "category_1_nm", "CATEGORY_1", "label"),
    CellRule(6, "category_2_id", "CATEGORY_2", "id"),
    CellRule(7, "category_2_nm", "CATEGORY_2", "label"),
    CellRule(8, "category_3_id", "CATEGORY_3", "id"),
    CellRule(9, "category_3_nm", "CATEGORY_3", "label"),
    CellRule(10, "brand_id", "BRAND", "id"),
    CellRule(11, "brand_nm", "BRAND", "label"),
    CellRule(12, "display_price_incl_tax", "DISPLAY_PRICE_INCL_TAX", "label"),
    CellRule(13, "display_price_excl_tax", "DISPLAY_PRICE_EXCL_TAX", "label"),
    CellRule(14, "new_used_kbn", "NEW_USED_KBN", "id"),
    CellRule(15, "purchase_date", "PURCHASE_DATE", "label"),
    CellRule(16, "catalog_desc", "CATALOG_DESC", "label"),
    CellRule(17, "dial_color", "DIAL_COLOR", "label"),
    CellRule(18, "material", "MATERIAL", "label"),
    CellRule(19, "gender_1", "GENDER", "id"),
    CellRule(20, "gender_2", "GENDER", "label"),
    CellRule(21, "size_text", "SIZE", "label"),
    CellRule(22, "purchase_rank", "PURCHASE_RANK", "id"),
    CellRule(23, "purchase_rank_nm", "PURCHASE_RANK", "label"),
    CellRule(24, "sales_rank", "SALES_RANK", "id"),
    CellRule(25, "sales_rank_nm", "SALES_RANK", "label"),
    CellRule(26, "image_list", None, None),
)

PRODUCT_CELLS: tuple[str, ...] = tuple(r.column for r in PRODUCT_LAYOUT)

# The event feed's seven cells in file order.
EVENT_CELLS: tuple[str, ...] = (
    "product_cd",
    "store_id",
    "store_nm",
    "new_used_kbn",
    "event_ts",
    "event_kind",
    "qty",
)

# Minimum parsed header width of a readable file, per entity.
MIN_COLUMNS = {"PRODUCT": len(PRODUCT_CELLS), "EVENT": len(EVENT_CELLS)}


def mapped(layout=PRODUCT_LAYOUT) -> tuple[CellRule, ...]:
    return tuple(r for r in layout if r.attr_cd is not None)


def attributes(layout=PRODUCT_LAYOUT) -> list[str]:
    """Attributes in first-appearance order."""
    seen: list[str] = []
    for r in mapped(layout):
        if r.attr_cd not in seen:
            seen.append(r.attr_cd)
    return seen


def cells_of(attr_cd: str, layout=PRODUCT_LAYOUT) -> tuple[CellRule, ...]:
    return tuple(r for r in layout if r.attr_cd == attr_cd)


def pair(attr_cd: str, layout=PRODUCT_LAYOUT) -> tuple[str | None, str | None]:
    """(id column, label column) of an attribute; either may be None."""
    id_col = next((r.column for r in cells_of(attr_cd, layout) if r.role == "id"), None)
    label_col = next((r.column for r in cells_of(attr_cd, layout) if r.role == "label"), None)
    return id_col, label_col
