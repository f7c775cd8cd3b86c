"""Readers for the raw tables, always with their declared schema, and the writer of partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    The schema is applied at the scan, so Spark neither samples files nor guesses types, and
    projections and filters above this call are pushed into the Parquet reader.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def write_partitioned(df: DataFrame, out: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` into ``out``, partitioned by ``columns``, with files that follow the amount of data.

    The rows are rebalanced first: adaptive execution gathers small partitions in one task and deals a
    large one over several, by their measured sizes. So a partition gets one file, or one per
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, and not one from every task of the input.
    """
    df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns).parquet(out)


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_file_tree(spark: SparkSession, root: str, snapshot: str = "current", glob: str | None = None) -> DataFrame:
    """Every file under the folder ``root`` as rows of the ``source_files`` shape.

    Uses Spark's binary file source with recursive lookup, so files are listed and read by the
    executors in parallel. Spark's file sources skip empty files and names starting with '_'
    or '.', so a corpus that must keep those is best exported to a ``source_files`` table.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(
        F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
        F.lit(snapshot).alias("snapshot"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )
