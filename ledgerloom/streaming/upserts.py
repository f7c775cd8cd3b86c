"""Structured Streaming jobs that keep current tables up to date from streams of row versions.

Every job reads its table as a file stream with the declared schema and handles each
micro-batch in ``foreachBatch``. A batch is written into a change log under
``<out>/log/batch_id=<n>/attempt=<id>``: a batch replayed after a stop before its commit writes
a second attempt with the same rows, and the merge on read keeps one of identical rows, so a
restart from the checkpoint never loses or doubles rows and nothing is deleted. The current
table is the change log merged by key on read, the newest version winning, so a late row
carrying an old edit time changes nothing, while a late row that is genuinely newer replaces
its key. Every few batches the log is folded into its current rows, and readers take the newest
fold and the batches behind it, so what a batch reads follows the size of the table and not its
history. ``compact`` writes the merged table as plain Parquet to a new folder when readers want
no merge.

Aggregates whose inputs can be replaced (daily and customer-month sales) are kept as two more
logs. Each batch writes what it changes in the totals of every order: new line versions are added
and those they replace are taken off. From the order totals it recomputes only the groups that
these orders touch, so the lines themselves are read once. A group that lost all its lines is
written as a tombstone and dropped on read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import GROSS_TYPE
from ledgerloom.functions.dates import month_start
from ledgerloom.operators.versions import latest_version
from ledgerloom.plans import analytics as A
from ledgerloom.plans import facts as FA
from ledgerloom.plans import staging as S
from ledgerloom.plans.checks import ingest_python_findings, ingest_sql_findings
from ledgerloom.plans.staging import sales_orders_latest
from ledgerloom.session import cut_lineage, work_folder
from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.tables import read_table, table_path, write_partitioned

LOG = "log"
ORDERS = "orders"
GROUPS = "groups"
FOLDED = "folded"
HEADERS = "headers"
CHECKPOINT = "_checkpoint"

#: Input files of one batch at least. More files mean fewer batches, each with later results.
FILES_PER_BATCH = 16

#: Batches of one run over a whole table at most. A batch looks up its keys in the current table, so
#: batches of a fixed size would make the work of a run grow with the square of the table.
RUN_BATCHES = 4

#: Batches after which a log is folded.
FOLD_EVERY = 16


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with its declared schema, oldest files first.

    A table stored as a folder streams its files; a table stored as one file streams the
    folder ``root`` restricted to that file's name. By default batches have ``FILES_PER_BATCH``
    files, or more where the table would take over ``RUN_BATCHES`` batches.
    """
    if files_per_batch is None:
        files_per_batch = max(FILES_PER_BATCH, -(-len(read_table(spark, root, name).inputFiles()) // RUN_BATCHES))
    reader = spark.readStream.schema(RAW_TABLES[name]).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root)


def write_batch(df: DataFrame, out: str, part: str, batch_id: int) -> str:
    """Write one micro-batch's rows to a new attempt folder of its batch and return the folder.

    A batch replayed after a stop writes a second attempt with the same rows; the merge on
    read keeps one of identical rows, so a replay neither doubles nor loses anything, and no
    folder is ever deleted.
    """
    folder = f"{out.rstrip('/')}/{part}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_log(spark: SparkSession, out: str, part: str) -> DataFrame | None:
    """All rows of a change log with their ``batch_id``."""
    path = f"{out.rstrip('/')}/{part}"
    if not _exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path).drop("attempt")


def _finished(spark: SparkSession, out: str, part: str) -> dict[int, str]:
    """One finished attempt for each batch of a part: the batch and the attempt's folder."""
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/{part}/*/*/_SUCCESS")
    found = p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p) or []
    folders = [f.getPath().getParent() for f in found]
    return {int(f.getParent().getName().rpartition("=")[2]): f.toString() for f in folders}


def _folds(spark: SparkSession, out: str) -> dict[int, str]:
    """Complete folds of a log: the last batch that each holds, and its folder."""
    return _finished(spark, out, FOLDED)


def read_changes(spark: SparkSession, out: str, columns: Sequence[str], upto: int | None = None) -> DataFrame | None:
    """Rows that merge to the table as of batch ``upto``, by default the last: the newest fold and
    the batches behind it. None if there are none yet."""
    log = read_log(spark, out, LOG)
    if log is None:
        return None
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    folds = {last: folder for last, folder in _folds(spark, out).items() if upto is None or last <= upto}
    if not folds:
        return log.select(*columns)
    last = max(folds)
    return spark.read.parquet(folds[last]).select(*columns).unionByName(log.filter(F.col("batch_id") > last).select(*columns))


def fold(spark: SparkSession, out: str, key: str, version: str, columns: Sequence[str], batch_id: int, every: int) -> None:
    """Write the current rows of a log to a new folder if ``every`` batches have passed."""
    if (batch_id + 1) % every == 0:
        now = merged(read_changes(spark, out, columns, batch_id), key, version, columns)
        now.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{FOLDED}/upto={batch_id}/attempt={uuid.uuid4().hex}")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], out: str) -> None:
    """Run ``handle`` on every micro-batch of ``stream`` until the input is drained.

    The checkpoint lives in ``<out>/_checkpoint``; running again resumes after the last
    committed batch.
    """
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out.rstrip('/')}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def merged(log: DataFrame | None, key: Sequence[str] | str, version: str, columns: Sequence[str]) -> DataFrame | None:
    """The change log merged by key: per key the row with the greatest version."""
    if log is None:
        return None
    return latest_version(log.select(*columns), key, version)


def compact(df: DataFrame, out: str, partition_by: Sequence[str] = ()) -> None:
    """Write a merged table as plain Parquet to the new folder ``out``."""
    if partition_by:
        write_partitioned(df, out, list(partition_by))
    else:
        df.write.mode("errorifexists").parquet(out)


# --- order lines -------------------------------------------------------------------------------

LINE_COLUMNS = tuple(f.name for f in RAW_TABLES["order_lines"].fields)


def current_lines(spark: SparkSession, out: str) -> DataFrame | None:
    """Merged order lines of an upsert log: one row per order_line_id, its latest version."""
    return merged(read_changes(spark, out, LINE_COLUMNS), "order_line_id", "last_edited_when", LINE_COLUMNS)


def upsert_order_lines(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Stream ``order_lines`` into an upsert log at ``out`` and return the current lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_version(batch, "order_line_id", "last_edited_when"), out, LOG, batch_id)
        fold(spark, out, "order_line_id", "last_edited_when", LINE_COLUMNS, batch_id, fold_every)

    run_stream(stream_table(spark, root, "order_lines", files_per_batch), handle, out)
    return current_lines(spark, out)


def load_stream_order_lines_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upsert_order_lines(spark, root, work_folder(spark, "order-lines-upsert")).select("order_line_id", "order_id", "stock_item_id", "quantity", "unit_price", "last_edited_when")


# --- aggregates over replaceable lines -------------------------------------------------------


SALES_COLUMNS = ("order_line_id", "order_id", "gross", "last_edited_when")


def _line_changes(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Lines that have a new latest version in a batch, each with the version ``before`` that it replaces.

    ``earlier`` holds the versions that came before. The versions in the batch and those that they may
    replace meet in one merge, so that a batch is shuffled as rows only once.
    """
    versions = lines.withColumn("known", F.lit(False))
    if earlier is not None:
        known = earlier.join(lines.select("order_line_id"), "order_line_id", "left_semi")
        versions = versions.unionByName(known.withColumn("known", F.lit(True)))
    line = F.struct("last_edited_when", "order_id", "gross")
    latest = versions.groupBy("order_line_id").agg(F.max(line).alias("now"), F.max(F.when(F.col("known"), line)).alias("before"))
    return latest.filter(~F.col("now").eqNullSafe(F.col("before"))).select("order_line_id", "now.*", "before")


def _order_changes(lines: DataFrame) -> DataFrame:
    """What ``_line_changes`` change in the totals of each order: lines, lines with a gross, and gross.

    A line counts on the order of its latest version.
    """
    added = F.struct("order_id", F.lit(1).alias("lines"), "gross")
    removed = F.struct("before.order_id", F.lit(-1).alias("lines"), (-F.col("before.gross")).cast(GROSS_TYPE).alias("gross"))
    moves = lines.select(F.inline(F.array(added, removed)))
    return moves.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(*_totals(F.when(F.col("gross").isNotNull(), F.col("lines"))))


def _totals(priced: Column) -> list[Column]:
    """Sums of ``lines``, of ``priced`` (the lines with a gross) and of ``gross``."""
    none = F.lit(0)
    return [
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(priced), none).alias("priced"),
        F.coalesce(F.sum("gross"), none).cast(GROSS_TYPE).alias("gross"),
    ]


def _group_log_stream(
    spark: SparkSession,
    root: str,
    out: str,
    keys: Sequence[str],
    group_of: Callable[[DataFrame], DataFrame],
    measures: Sequence[Column],
    files_per_batch: int | None,
    fold_every: int,
) -> None:
    """Maintain per-group aggregates of the current lines as a log of recomputed groups.

    ``group_of(headers)`` gives the ``keys`` and the order_id of every order that counts; ``measures``
    aggregate a group's orders, each with its ``lines`` and ``gross``.
    """
    # merged once per run, not once per batch
    headers = cut_lineage(group_of(sales_orders_latest(read_table(spark, root, "sales_orders"), ("customer_id", "order_date"))))
    gross = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(GROSS_TYPE).alias("gross")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_changes(spark, out, SALES_COLUMNS, batch_id - 1)
        lines = batch.select("order_line_id", "order_id", gross, "last_edited_when")
        new = spark.read.parquet(write_batch(_line_changes(lines, earlier), out, LOG, batch_id))
        write_batch(_order_changes(new), out, ORDERS, batch_id)
        # a replayed batch has several attempts with the same changes, of which one counts
        changes = {n: folder for n, folder in _finished(spark, out, ORDERS).items() if n <= batch_id}
        touched = cut_lineage(headers.join(spark.read.parquet(changes[batch_id]), "order_id", "left_semi").select(*keys).distinct())
        orders = spark.read.parquet(*changes.values()).join(headers.join(touched, [*keys], "left_semi"), "order_id")
        orders = orders.groupBy("order_id", *keys).agg(*_totals(F.col("priced"))).filter(F.col("lines") > 0)
        fresh = orders.withColumn("gross", F.when(F.col("priced") > 0, F.col("gross"))).groupBy(*keys).agg(*measures, F.lit(False).alias("_deleted"))
        write_batch(touched.join(fresh, [*keys], "left").fillna(True, ["_deleted"]), out, GROUPS, batch_id)
        fold(spark, out, "order_line_id", "last_edited_when", SALES_COLUMNS, batch_id, fold_every)

    run_stream(stream_table(spark, root, "order_lines", files_per_batch), handle, out)


def current_groups(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Latest recomputation of every group, tombstones dropped."""
    log = read_log(spark, out, GROUPS)
    cols = [c for c in log.columns if c not in ("batch_id",)]
    latest = latest_version(log.select(*cols, "batch_id"), list(keys), "batch_id")
    return latest.filter(~F.col("_deleted")).drop("_deleted", "batch_id")


def _by_day(headers: DataFrame) -> DataFrame:
    return headers.filter(F.col("order_date").isNotNull()).select("order_date", "order_id")


def daily_sales_stream(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Daily lines and gross by order date, maintained from the order line stream."""
    measures = [F.sum("lines").alias("lines"), F.sum("gross").cast(GROSS_TYPE).alias("gross_amount")]
    _group_log_stream(spark, root, out, ["order_date"], _by_day, measures, files_per_batch, fold_every)
    return current_groups(spark, out, ["order_date"]).select("order_date", "lines", "gross_amount")


def _by_customer_month(headers: DataFrame) -> DataFrame:
    base = headers.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return base.select("customer_id", month_start(F.col("order_date")).alias("month"), "order_id")


def customer_month_totals_stream(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Customer-month gross and distinct orders, maintained from the order line stream."""
    measures = [F.sum("gross").cast(GROSS_TYPE).alias("gross_amount"), F.count("*").alias("orders")]
    _group_log_stream(spark, root, out, ["customer_id", "month"], _by_customer_month, measures, files_per_batch, fold_every)
    return current_groups(spark, out, ["customer_id", "month"]).select("customer_id", "month", "gross_amount", "orders")


# --- point-in-time fact ---------------------------------------------------------------------


def fact_stream(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """The point-in-time order-line fact upserted by line from the order line stream.

    Each batch's newest line versions get their fact rows (header and customer version from
    the current headers and dimensions); the log keeps the line's edit time so the newest
    version of a line wins on read. ``compact`` writes it partitioned by order month.
    """
    _, headers, versions = FA.load_fact_inputs(spark, root)
    columns = [*FA.POINT_IN_TIME_COLUMNS, "last_edited_when"]
    # merged and given their customer version once per run, not once per batch; a batch reads few of the columns
    current = f"{out.rstrip('/')}/{HEADERS}/{uuid.uuid4().hex}"
    FA.point_in_time_headers(headers, versions).write.mode("errorifexists").parquet(current)
    headers = spark.read.parquet(current)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = FA.point_in_time_fact(S.order_lines_latest(batch), headers, ["last_edited_when"])
        write_batch(rows.select(*columns), out, LOG, batch_id)
        fold(spark, out, "sales_order_line_key", "last_edited_when", columns, batch_id, fold_every)

    run_stream(stream_table(spark, root, "order_lines", files_per_batch), handle, out)
    return merged(read_changes(spark, out, columns), "sales_order_line_key", "last_edited_when", columns).select(*FA.POINT_IN_TIME_COLUMNS)


def compact_fact(fact: DataFrame, out: str) -> None:
    """Write the merged fact partitioned by order month."""
    compact(fact.withColumn("order_month", month_start(F.col("order_date"))), out, ["order_month"])


# --- linter outputs -------------------------------------------------------------------------


def linter_findings_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Linter findings from the tool output stream, keeping each path's newest output.

    The log keeps raw outputs; on read, the newest output per path and tool is flattened, so
    an older output that arrives late never replaces a newer one's findings.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        linters = batch.filter(F.col("tool").isin("sql_linter", "python_linter"))
        write_batch(latest_version(linters, ["path", "tool"], "received_at"), out, LOG, batch_id)

    run_stream(stream_table(spark, root, "tool_outputs"), handle, out)
    outputs = read_log(spark, out, LOG).drop("batch_id")
    sql = ingest_sql_findings(outputs).select("path", F.lit("sql").alias("language"), "seq", "line", "column", "message")
    py = ingest_python_findings(outputs).select("path", F.lit("python").alias("language"), "seq", "line", "column", "message")
    return sql.unionByName(py)


def load_stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales_stream(spark, root, work_folder(spark, "daily-sales"))


def load_stream_customer_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return customer_month_totals_stream(spark, root, work_folder(spark, "customer-month-totals"))


def load_stream_fact_sales_order_line(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "fact-stream")
    compact_fact(fact_stream(spark, root, out), f"{out}/current")
    return spark.read.parquet(f"{out}/current").select(*FA.POINT_IN_TIME_COLUMNS)


def load_stream_linter_findings(spark: SparkSession, root: str) -> DataFrame:
    return linter_findings_stream(spark, root, work_folder(spark, "linter-findings"))


# --- reference SQL (DuckDB) for the final tables of the streams, used by the tests -----------

STREAM_ORDER_LINES_UPSERT_SQL = (
    "SELECT order_line_id, order_id, stock_item_id, quantity, unit_price, last_edited_when FROM ("
    + S.ORDER_LINES_LATEST_SQL
    + ")"
)

STREAM_DAILY_SALES_SQL = S.LATEST_LINES_AND_HEADERS_SQL + """
SELECT h.order_date, count(*) AS lines, sum(l.quantity * l.unit_price) AS gross_amount
FROM l JOIN h ON h.order_id = l.order_id WHERE h.order_date IS NOT NULL GROUP BY 1
"""

STREAM_CUSTOMER_MONTH_TOTALS_SQL = "SELECT customer_id, month, gross_amount, orders FROM (" + A.CUSTOMER_MONTHLY_SPEND_SQL + ")"

STREAM_FACT_SALES_ORDER_LINE_SQL = FA.FACT_SALES_ORDER_LINE_POINT_IN_TIME_SQL
