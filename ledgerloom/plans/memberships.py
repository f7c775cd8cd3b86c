"""One membership timeline per customer from overlapping and repeated membership periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

#: Day numbers that stand for a period without a begin or without an end.
OPEN_BEGIN, OPEN_END = -(1 << 40), 1 << 40


def _date(day: Column) -> Column:
    return F.when(day.between(OPEN_BEGIN + 1, OPEN_END - 2), F.date_from_unix_date(day.cast("int")))


def membership_timeline(memberships: DataFrame) -> DataFrame:
    """Longest runs of days with one membership per customer: membership, begin_date, end_date.

    Periods include both of their days; a NULL bound is open, and a period that begins after its
    end covers nothing. Where periods overlap, the latest begin wins, then the latest end, then the
    greatest name. Days without a period are in no run. Rows without a customer are left out.

    Of the periods that begin on one day only one can ever win, so the rows of a customer are
    reduced to one per begin before they meet: a customer with very many rows, or repeated ones,
    leaves no more than there are days in the calendar.
    """
    begin = F.coalesce(F.unix_date("begin_effective_date").cast("long"), F.lit(OPEN_BEGIN))
    end = F.coalesce(F.unix_date("end_effective_date").cast("long"), F.lit(OPEN_END))
    rows = memberships.filter(F.col("customer_id").isNotNull()).select("customer_id", begin.alias("begin"), F.struct(end.alias("end"), "membership").alias("period"))
    winners = rows.filter(F.col("begin") <= F.col("period.end")).groupBy("customer_id", "begin").agg(F.max("period").alias("period"))
    periods = winners.groupBy("customer_id").agg(F.collect_list(F.struct("begin", "period")).alias("periods"))
    # The membership can change only where a period begins and behind its end.
    changes = F.array_distinct(F.concat(F.transform("periods", lambda p: p["begin"]), F.transform("periods", lambda p: p["period"]["end"] + 1)))
    days = periods.select("customer_id", "periods", F.explode(changes).alias("day"))
    valid = F.array_max(F.filter("periods", lambda p: (p["begin"] <= F.col("day")) & (F.col("day") <= p["period"]["end"])))
    stretches = days.select("customer_id", "day", valid.alias("valid"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    state = F.struct(F.col("valid").isNotNull().alias("covered"), F.col("valid.period.membership").alias("membership"))
    starts = stretches.select("customer_id", "day", state.alias("state")).withColumn("before", F.lag("state").over(in_order))
    runs = starts.filter(~F.col("state").eqNullSafe(F.col("before"))).withColumn("next", F.lead("day").over(in_order))
    return runs.filter("state.covered").select(
        "customer_id", F.col("state.membership").alias("membership"), _date(F.col("day")).alias("begin_date"), _date(F.col("next") - 1).alias("end_date")
    )


def load_membership_timeline(spark: SparkSession, root: str) -> DataFrame:
    return membership_timeline(read_table(spark, root, "memberships"))


# --- reference SQL (DuckDB), used by the tests: every day on its own ---------------------------

MEMBERSHIP_TIMELINE_SQL = """
WITH m AS (
    SELECT DISTINCT customer_id, membership, coalesce(begin_effective_date, DATE '1900-01-01') AS b, coalesce(end_effective_date, DATE '2100-01-01') AS e
    FROM memberships WHERE customer_id IS NOT NULL
),
days AS (SELECT customer_id, membership, b, e, unnest(generate_series(b, e, INTERVAL 1 DAY))::DATE AS d FROM m WHERE b <= e),
best AS (
    SELECT customer_id, d, membership FROM days
    QUALIFY row_number() OVER (PARTITION BY customer_id, d ORDER BY b DESC, e DESC, membership DESC NULLS LAST) = 1
),
runs AS (
    SELECT *, d - row_number() OVER (PARTITION BY customer_id, membership ORDER BY d)::INTEGER AS run FROM best
)
SELECT customer_id, membership, nullif(min(d), DATE '1900-01-01') AS begin_date, nullif(max(d), DATE '2100-01-01') AS end_date
FROM runs GROUP BY customer_id, membership, run
"""
