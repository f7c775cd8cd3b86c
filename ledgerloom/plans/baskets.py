"""Which stock items stand on the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.staging import order_lines_latest
from ledgerloom.sources.tables import read_table


def items_bought_together(lines: DataFrame, most: int = 5) -> DataFrame:
    """For each stock item the ``most`` other items that share the most orders with it.

    An item counts once per order. ``share`` is the part of the item's orders that hold the other one
    too. Ties go to the smaller id, and items that never share an order have no rows. Each pair is
    counted once and then read both ways. Spark keeps the best of each task before it ranks, so an item
    that meets all others costs no task more than its share.
    """
    held = lines.filter(F.col("order_id").isNotNull() & F.col("stock_item_id").isNotNull()).select("order_id", "stock_item_id").distinct()
    other = held.select("order_id", F.col("stock_item_id").alias("other_item_id"))
    pairs = held.join(other, "order_id").filter(F.col("stock_item_id") < F.col("other_item_id"))
    counts = pairs.groupBy("stock_item_id", "other_item_id").agg(F.count("*").alias("orders_together"))
    ways = F.array(F.struct("stock_item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("stock_item_id"), F.col("stock_item_id").alias("other_item_id")))
    both = counts.select(F.explode(ways).alias("way"), "orders_together").select("way.*", "orders_together")
    rank = F.row_number().over(Window.partitionBy("stock_item_id").orderBy(F.desc("orders_together"), "other_item_id"))
    best = both.withColumn("rank", rank).filter(F.col("rank") <= most)
    orders = held.groupBy("stock_item_id").agg(F.count("*").alias("orders"))
    return best.join(orders, "stock_item_id").select(
        "stock_item_id", "rank", "other_item_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share")
    )


def load_items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return items_bought_together(order_lines_latest(read_table(spark, root, "order_lines"), ("order_id", "stock_item_id")))


# --- reference SQL (DuckDB), used by the tests ----------------------------------------------

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH l AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1
),
o AS (SELECT DISTINCT order_id, stock_item_id FROM l WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL),
p AS (
    SELECT a.stock_item_id, b.stock_item_id AS other_item_id, count(*) AS orders_together
    FROM o a JOIN o b ON a.order_id = b.order_id AND a.stock_item_id <> b.stock_item_id GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_item_id ORDER BY orders_together DESC, other_item_id) AS rank FROM p)
SELECT stock_item_id, rank, other_item_id, orders_together,
       orders_together / (SELECT count(*) FROM o WHERE o.stock_item_id = r.stock_item_id) AS share
FROM r WHERE rank <= 5
"""
