"""Price and stock formulas of the catalog and the KPI mart.

None of them rounds or clamps: markups give negative discounts and any
discounted sale gives a negative margin, since no cost is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_sale(sale_price: Column, regular_price: Column) -> Column:
    """Sale price strictly below the regular price; NULL if either is NULL."""
    return sale_price < regular_price


def discount_pct(regular_price: Column, sale_price: Column) -> Column:
    """Markdown as a percentage of the regular price.

    0.0 when the regular price is NULL, zero or negative; NULL when only the
    sale price is missing.
    """
    return F.when(
        regular_price > 0, (regular_price - sale_price) / regular_price * 100
    ).otherwise(F.lit(0.0))


def margin_pct(revenue: Column, regular_price: Column, units_sold: Column) -> Column:
    """Gap between revenue and list value as a percentage of revenue; 0.0 when
    revenue is not positive, NULL when the list price is unknown."""
    return F.when(
        revenue > 0, (revenue - regular_price * units_sold) / revenue * 100
    ).otherwise(F.lit(0.0))


def stock_out_flag(units_sold: Column, stock_on_hand: Column) -> Column:
    """1.0 when more units sold than were on hand, else 0.0 (also for unknown
    stock)."""
    return F.when(units_sold > stock_on_hand, F.lit(1.0)).otherwise(F.lit(0.0))


def available(stock_on_hand: Column, stock_reserved: Column) -> Column:
    """Stock that can still be sold."""
    return stock_on_hand - stock_reserved
