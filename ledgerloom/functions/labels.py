"""Text labels for flags, missing values and value segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "Undefined"
INVALID = "Invalid"

# Labels of the boolean attributes, as (true label, false label).
PERMITTED_TO_LOGON = ("Permitted to Logon", "Not Permitted to Logon")
SYSTEM_USER = ("System User", "Not System User")
EMPLOYEE = ("Employee", "Not Employee")
SALESPERSON = ("Salesperson", "Not Salesperson")
SENT_STATEMENT = ("Sent Statement", "Not Sent Statement")
ON_CREDIT_HOLD = ("On Credit Hold", "Not On Credit Hold")
CHILLER_STOCK = ("Chiller Stock", "Not Chiller Stock")
UNDERSUPPLY_BACKORDERED = ("Undersupply Backordered", "Not Undersupply Backordered")


def label_boolean(flag: Column, labels: tuple[str, str]) -> Column:
    """True and false become the two labels; NULL becomes 'Undefined'."""
    yes, no = labels
    return F.when(flag, F.lit(yes)).when(~flag, F.lit(no)).otherwise(F.lit(UNDEFINED))


def fill_key(key: Column) -> Column:
    """A missing foreign key points at the 'Undefined' member, key 0."""
    return F.coalesce(key, F.lit(0).cast("bigint"))


def fill_text(text: Column) -> Column:
    """Missing text becomes 'Undefined'."""
    return F.coalesce(text, F.lit(UNDEFINED))


def segment_exclusive(p: Column) -> Column:
    """Segment from a percent rank: High if 0.8 < p < 1, Low if p <= 0.5, otherwise Medium.

    The top value (p = 1) is therefore Medium, and a NULL rank is Medium too.
    """
    return (
        F.when((p < 1) & (p > 0.8), F.lit("High"))
        .when(p <= 0.5, F.lit("Low"))
        .otherwise(F.lit("Medium"))
    )


def segment_inclusive(p: Column) -> Column:
    """Segment from a percent rank: High if 0.8 <= p <= 1, Medium if 0.5 <= p <= 0.8, otherwise Low."""
    return (
        F.when(p.between(0.8, 1), F.lit("High"))
        .when(p.between(0.5, 0.8), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def label_weekend(day_name_short: Column) -> Column:
    """'Weekend' for Saturday and Sunday, 'Weekday' for the other days, 'Invalid' otherwise."""
    return (
        F.when(day_name_short.isin("Sat", "Sun"), F.lit("Weekend"))
        .when(day_name_short.isin("Mon", "Tue", "Wed", "Thu", "Fri"), F.lit("Weekday"))
        .otherwise(F.lit(INVALID))
    )
