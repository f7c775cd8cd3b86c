"""SQL models and their references: the order in which they can be built, and what a change affects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.corpus import changed_files, scan_files
from ledgerloom.session import cut_lineage, work_folder
from ledgerloom.sources.tables import read_table

#: A reference to another model, ``{{ ref('name') }}``, with any white space between its parts.
REFERENCE = r"""(?U)\{\{\s*ref\s*\(\s*(['"])((?:(?!\1).)*)\1\s*\)\s*\}\}"""

#: Folders at the start of a path that name a repository.
REPOSITORY_PARTS = 4


def model_name() -> tuple[Column, Column]:
    """``repository`` and ``model`` of the SQL file at ``path``: its first folders, and its name without suffix."""
    parts = F.split("path", "/")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    return (
        F.array_join(F.slice(folders, 1, REPOSITORY_PARTS), "/").alias("repository"),
        F.regexp_replace(F.element_at(parts, -1), r"\.sql$", "").alias("model"),
    )


def model_references(files: DataFrame) -> DataFrame:
    """Distinct (repository, model, reference) of SQL files; reference is NULL once for every model.

    Files of one name in a repository are one model. Undecodable files are models without references.
    """
    named = files.filter(F.col("language") == "sql").select(
        *model_name(),
        F.regexp_extract_all("content", F.lit(REFERENCE), F.lit(2)).alias("found"),
    )
    none = F.array(F.lit(None).cast("string"))
    return named.select("repository", "model", F.explode(F.concat(none, F.coalesce("found", none))).alias("reference")).distinct()


def write_model_references(files: DataFrame, out: str) -> None:
    """Write the table of references to the new folder ``out``."""
    model_references(files).write.mode("errorifexists").parquet(out)


def model_build_order(references: DataFrame) -> DataFrame:
    """Per repository and model: references, missing ones, and the stage in which it can be built.

    Stage 1 needs no other model, and each later stage only earlier ones. Models in a cycle, and
    those that need one, have no stage. Every round takes one stage off the graph and keeps the rest, so
    there are as many rounds as stages, each smaller than the one before.
    """
    models = references.filter(F.col("reference").isNull()).select("repository", "model")
    wanted = references.filter(F.col("reference").isNotNull())
    known = models.select("repository", F.col("model").alias("reference"), F.lit(True).alias("known"))
    links = cut_lineage(wanted.join(known, ["repository", "reference"], "left"))
    counts = links.groupBy("repository", "model").agg(F.count("*").alias("references"), F.count_if(F.col("known").isNull()).alias("missing"))
    left, needs = cut_lineage(models), links.filter("known").select("repository", "model", "reference")
    staged = None
    stage = 0
    while True:
        stage += 1
        waiting = needs.select("repository", "model").distinct()
        ready = cut_lineage(left.join(waiting, ["repository", "model"], "left_anti").withColumn("stage", F.lit(stage)))
        staged = ready if staged is None else staged.unionByName(ready)
        if ready.isEmpty():
            break
        left = cut_lineage(left.join(waiting, ["repository", "model"], "left_semi"))
        built = ready.select("repository", F.col("model").alias("reference"))
        needs = cut_lineage(needs.join(built, ["repository", "reference"], "left_anti"))
    none = F.lit(0).cast("long")
    order = staged.unionByName(left.withColumn("stage", F.lit(None).cast("int"))).join(counts, ["repository", "model"], "left")
    return order.select("repository", "model", F.coalesce("references", none).alias("references"), F.coalesce("missing", none).alias("missing"), "stage")


def load_model_build_order(spark: SparkSession, root: str) -> DataFrame:
    """Build order of the current models; the table of references is written first."""
    out = work_folder(spark, "model-references")
    write_model_references(scan_files(read_table(spark, root, "source_files")), out)
    return model_build_order(spark.read.parquet(out))


def models_affected_by_change(references: DataFrame, changes: DataFrame) -> DataFrame:
    """Models that changed or lead to a changed one, with the fewest references between them.

    ``changes`` lists changed files (``changed_files``). A model whose files are all gone has no row, but
    what refers to its name is affected. Each round writes the models it newly reached, so a cycle ends
    the walk, and there are as many rounds as the greatest distance.
    """
    key = ["repository", "model"]
    links = cut_lineage(references)
    reached = newest = cut_lineage(changes.filter(F.col("language") == "sql").select(*model_name()).distinct().withColumn("distance", F.lit(0)))
    distance = 0
    while not newest.isEmpty():
        distance += 1
        target = newest.select("repository", F.col("model").alias("reference"))
        newest = cut_lineage(links.join(target, ["repository", "reference"]).select(*key).distinct().join(reached, key, "left_anti").withColumn("distance", F.lit(distance)))
        reached = reached.unionByName(newest)
    return reached.join(links.filter(F.col("reference").isNull()), key, "left_semi")


def load_models_affected_by_change(spark: SparkSession, root: str) -> DataFrame:
    source_files = read_table(spark, root, "source_files")
    return models_affected_by_change(model_references(scan_files(source_files)), changed_files(source_files))
