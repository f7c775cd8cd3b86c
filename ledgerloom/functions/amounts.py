"""Exact order-line money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_TYPE = "decimal(38,2)"
TAX_TYPE = "decimal(38,7)"


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, exact at two decimals; NULL if either input is NULL."""
    return (quantity.cast("decimal(20,0)") * unit_price).cast(GROSS_TYPE)


def tax_amount(quantity: Column, unit_price: Column, tax_rate: Column) -> Column:
    """gross x rate / 100, exact at seven decimals (the rate is a percentage)."""
    scaled = (quantity.cast("decimal(20,0)") * (unit_price * tax_rate)).cast(TAX_TYPE)
    return (scaled / F.lit(100)).cast(TAX_TYPE)


def net_amount(quantity: Column, unit_price: Column, tax_rate: Column) -> Column:
    """gross - tax, computed as gross x (100 - rate) / 100 so that no digit is lost."""
    scaled = (quantity.cast("decimal(20,0)") * (unit_price * (F.lit(100) - tax_rate))).cast(TAX_TYPE)
    return (scaled / F.lit(100)).cast(TAX_TYPE)
