"""Language-model scores from a class-based bigram model (Brown et al., 1992).

Exchange clustering puts the most frequent words into classes so that neighbouring classes predict each
other best. Every other word of the training texts joins the class whose neighbours are most like its
own. Only words that training never saw go by their ending. A token's probability is that of its class
after the previous token's class, times that of the word within its class:

    P(w | v) = P(class(w) | class(v)) * P(w | class(w))

Counting, clustering and scoring read every text. What the driver holds is bounded: the neighbour
counts of ``ITEMS`` items and the counts and classes of ``FREQUENT`` words. Those of all other words stay
in a distributed table, which the words of each document join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import TABLE_BYTES, WordRows, read_table, text_blocks
from ledgerloom.session import work_folder

#: The end of a text. No word holds a blank.
END = b" "

#: Items to cluster: the end, frequent words and, for all others, endings of two letters.
ITEMS = 2048
ENDINGS = 512
CLASSES = 64
ROUNDS = 8

#: Most frequent words, whose counts and classes every task knows.
FREQUENT = 300_000

#: Neighbours that a task gathers before it hands on their counts.
GATHERED = 2_000_000

#: How strongly a class's overall share counts against what follows the previous class.
PRIOR = 20.0


def tokens_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]  # bytes.lower leaves other letters


def ending(word: bytes) -> bytes:
    if word.isascii():
        return b"\n" + word[-2:]
    return b"\n" + word.decode("utf-8", "surrogatepass")[-2:].encode("utf-8", "surrogatepass")


#: The item of words whose ending has none.
OTHER = b"\n"


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words in a task, handed on whenever many have gathered."""
    sums: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.binary()), pa.array(list(sums.values()), pa.int64())], ["word", "n"])

    for _, texts in text_blocks(batches):
        for text in texts:
            sums.update(tokens_of(text))
        if len(sums) > 500_000:
            yield rows()
            sums.clear()
    yield rows()


@dataclass(frozen=True)
class Items:
    """Numbers of the items: 0 is the end."""

    words: dict[bytes, int]

    def number(self, word: bytes) -> int:
        own = self.words.get(word)
        return own if own is not None else self.words.get(ending(word), self.words[OTHER])


def count_neighbours(texts: DataFrame, items: Items) -> np.ndarray:
    """How often each item follows each other one. Every text begins after an end."""
    size = max(items.words.values(), default=0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordRows(lambda words: np.fromiter(map(items.number, words), np.int64))
        sums = np.zeros(size * size, np.int64)
        for _, texts in text_blocks(batches):
            numbers = table.figures_of([tokens_of(t) for t in texts])
            np.add.at(sums, np.append(0, numbers[:-1]) * size + numbers, 1)
        found = np.flatnonzero(sums)
        for at in range(0, len(found), 500_000):
            part = found[at : at + 500_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(sums[part])], ["pair", "n"])

    pairs = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return out.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """The class of every item, by moving one item at a time to where the likelihood gains most.

    Class 0 is kept for item 0. The likelihood of a class bigram model is the sum of n log n over the
    counts of class pairs, less the same sum over the classes as first and as second member.
    """
    size = len(pairs)
    own = np.zeros(size, np.int64)
    if classes < 3 or size < 2:
        own[1:] = 1
        return own
    order = 1 + np.argsort(-pairs[1:].sum(axis=1), kind="stable")
    own[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # of each item: what follows it, what precedes it
    joint = member.T @ after

    def weight(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    for _ in range(rounds):
        moved = 0
        for item in order:
            old, right, left, self_n = own[item], after[item].copy(), before[item].copy(), pairs[item, item]
            right[old] -= self_n
            left[old] -= self_n
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= self_n
            first, second = joint.sum(axis=1), joint.sum(axis=0)
            gain = (weight(joint + right) - weight(joint)).sum(axis=1) + (weight(joint + left[:, None]) - weight(joint)).sum(axis=0)
            corner = joint.diagonal()
            gain += weight(corner + right + left + self_n) - weight(corner + right) - weight(corner + left) + weight(corner)
            gain -= weight(first + right.sum() + self_n) - weight(first) + weight(second + left.sum() + self_n) - weight(second)
            gain[0] = -np.inf
            new = int(gain.argmax())
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += self_n
            if new != old:
                moved += 1
                own[item] = new
                after[:, old] -= pairs[:, item]
                after[:, new] += pairs[:, item]
                before[:, old] -= pairs[item]
                before[:, new] += pairs[item]
        if moved <= size // 200:
            break
    return own


def count_contexts(texts: DataFrame, items: Items, classes: np.ndarray) -> DataFrame:
    """For every word without an item, the classes before it and, from ``CLASSES`` on, after it, with counts.

    A word has a row from each task, or a few, so that none is frequent here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def learn(words: list[bytes]) -> np.ndarray:  # of each word: its class, less CLASSES if it has no item
            return np.array([int(classes[items.number(w)]) - (0 if w in items.words else CLASSES) for w in words], np.int64)

        table = WordRows(learn, most_bytes=1 << 60)  # emptied below, together with what refers to it

        def rows() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
            word, context = np.divmod(keys, 2 * CLASSES)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            ends = pa.array(np.append(starts, len(word)), pa.int32())
            names = list(table.numbers)
            columns = [pa.array([names[k] for k in word[starts]], pa.binary())]
            columns += [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (context, n)]
            return pa.RecordBatch.from_arrays(columns, ["word", "contexts", "times"])

        for _, block in text_blocks(batches):
            at = table.number([tokens_of(t) for t in block])
            kind = table.figures[at]
            path = kind % CLASSES
            rare = np.flatnonzero(kind < 0)  # never last, since an end follows
            parts += [at[rare] * 2 * CLASSES + np.where(rare > 0, path[rare - 1], 0), (at[rare] * 2 + 1) * CLASSES + path[rare + 1]]
            if sum(map(len, parts)) > GATHERED or table.bytes > TABLE_BYTES:
                yield rows()
                table.clear()
                parts.clear()
        yield rows()

    return texts.mapInArrow(run, "word binary, contexts array<int>, times array<int>")


def join_classes(contexts: DataFrame, joint: np.ndarray) -> DataFrame:
    """Word, ``n`` and ``class`` of every word: the class that makes its neighbours likeliest.

    ``joint`` has how often each class follows each other one. Class 0 stays the end's own.
    """
    before, after = joint.sum(axis=1), joint.sum(axis=0)
    share = (before + 0.5) / (before + 0.5).sum()
    left = np.log((joint + PRIOR * share[:, None]) / (after + PRIOR))
    right = np.log((joint.T + PRIOR * share[:, None]) / (before + PRIOR))
    likely = np.concatenate([left, right])
    likely[:, 0] = -1e9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rest = pa.array([], pa.binary()), np.zeros((0, 2 * CLASSES))  # the last word may go on in the next batch

        def judged(words: pa.Array, times: np.ndarray) -> pa.RecordBatch:
            own = (times @ likely).argmax(axis=1)
            n = times[:, :CLASSES].sum(axis=1).astype(np.int64)
            return pa.RecordBatch.from_arrays([words, pa.array(n), pa.array(own, pa.int32())], ["word", "n", "class"])

        for batch in batches:
            if len(batch):
                lists, words = batch.column("contexts"), pa.concat_arrays([last, batch.column("word")])
                new = np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
                word = np.cumsum(new) - 1
                cells = np.repeat(word[len(last) :], lists.value_lengths().to_numpy()) * 2 * CLASSES + lists.flatten().to_numpy()
                size = word[-1] + 1
                times = np.bincount(cells, batch.column("times").flatten().to_numpy(), size * 2 * CLASSES).reshape(size, -1)
                times[: len(rest)] += rest
                words = words.take(pa.array(np.flatnonzero(new)))
                yield judged(words[:-1], times[:-1])
                last, rest = words[-1:], times[-1:]
        yield judged(last, rest)

    ordered = contexts.repartition("word").sortWithinPartitions("word")
    return ordered.mapInArrow(run, "word binary, n long, class int")


@dataclass(frozen=True)
class ClassModel:
    """Within class k, a word seen n times has (n - discount) / totals[k], a new word ``unseen[k]``, a
    logarithm. ``frequent`` has count and class of words."""

    items: Items
    classes: np.ndarray
    totals: np.ndarray
    unseen: np.ndarray
    discount: float
    frequent: dict[bytes, tuple[int, int]]
    tokens: int
    types: int

    def class_of(self, word: bytes) -> int:
        """The class of a frequent word, and the one that any other word has if training never saw it."""
        known = self.frequent.get(word)
        return known[1] if known else int(self.classes[self.items.number(word)])


def learn_classes(texts: DataFrame, counts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Cluster all words of ``texts`` (a column ``text``), given their ``counts``.

    Also returns the table of all words with ``n`` and ``class``.
    """
    spark = texts.sparkSession
    tokens, types, once, twice = counts.agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long")), F.sum((F.col("n") == 2).cast("long"))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(ITEMS - ENDINGS).toArrow()
    seeds = dict(zip(map(bytes, top["word"].to_pylist()), top["n"].to_pylist(), strict=True))
    last = F.concat(F.lit(OTHER), F.expr("cast(right(cast(word as string), 2) as binary)"))
    ends = counts.where(F.col("word") != END).groupBy(last.alias("word")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(ENDINGS - 1).toArrow()
    chosen = [*(w for w in seeds if w != END), *map(bytes, ends["word"].to_pylist()), OTHER]
    items = Items({END: 0} | {w: k for k, w in enumerate(chosen, 1)})
    pairs = count_neighbours(texts, items)
    classes = exchange(pairs, CLASSES)
    member = np.eye(CLASSES)[classes]

    own = [(w, n, int(classes[items.words[w]])) for w, n in seeds.items()]
    folder = work_folder(spark, "word-classes")
    others = join_classes(count_contexts(texts, items, classes), member.T @ pairs @ member)
    others.unionByName(spark.createDataFrame(own, "word binary, n long, class int")).write.parquet(folder)
    words = spark.read.parquet(folder)

    sums = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types"), F.sum((F.col("n") == 1).cast("long")).alias("once")).toArrow()
    by_class = np.zeros((3, CLASSES))
    by_class[:, sums["class"].to_numpy()] = [sums[c].to_numpy() for c in ("n", "types", "once")]
    totals, known, single = by_class
    discount = min(0.9, max(0.1, (once or 0) / max(1, (once or 0) + 2 * (twice or 0))))
    # new words of a class share what discounting frees, as if there were as many as were seen once
    freed = np.where(known > 0, discount * known / np.maximum(totals, 1), 1.0)
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = dict(zip(map(bytes, top["word"].to_pylist()), zip(top["n"].to_pylist(), top["class"].to_pylist(), strict=True), strict=True))
    return ClassModel(items, classes, np.maximum(totals, 1), np.log10(freed / (single + 1)), discount, frequent, tokens or 0, types or 0), words


def trace_texts(docs: DataFrame, model: ClassModel, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The classes of every text's tokens, a byte each, as ``path``, and what does not depend on their order.

    Returns ``id``, ``copies`` (rows that agree on id and text are one), ``path``, ``n_known``,
    ``base_score`` and ``within``, the log10 probability of the words within their classes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(text_col).alias("copy"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by ITEMS, FREQUENT and CLASSES
    norm = float(np.log10(model.tokens + 0.1 * (model.types + 1)))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        classes = m.classes.tolist()

        def learn(new: list[bytes]) -> np.ndarray:
            """Of each word: log10 P(word | class), the base's log10 (count + 0.1), and its class; NaN if the task can't know."""
            known = list(map(m.frequent.get, new))
            n = np.array([k[0] if k else np.nan for k in known], float)
            own = np.array([k[1] if k else classes[m.items.number(w)] for w, k in zip(new, known, strict=True)], np.int64)
            return np.stack([np.log10((n - m.discount) / m.totals[own]), np.log10(n + 0.1), own], axis=1)

        table = WordRows(learn)
        for block, texts in text_blocks(batches):
            found = [tokens_of(t) for t in texts]
            sizes = np.array([len(t) for t in found])
            starts = np.cumsum(sizes) - sizes
            near = table.figures_of(found)
            path, near = near[:, 2].astype(np.uint8), near[:, :2]
            rare = np.isnan(near[:, 0])
            within, base = np.add.reduceat(np.where(rare[:, None], 0.0, near), starts).T
            here = np.flatnonzero(rare)
            owner = np.repeat(np.arange(len(found)), sizes)[here]
            place = here - starts[owner]
            # a text's own row carries what is known already; its word is none
            word = [b"\n%d" % k for k in range(len(found))] + list(compress(chain.from_iterable(found), rare.tolist()))
            paths = [path[a : a + n].tobytes() for a, n in zip(starts, sizes, strict=True)] + [None] * len(here)
            take, blank = pa.array(np.concatenate([np.arange(len(found)), owner])), np.zeros(len(here))
            columns = [block.column("id").take(take), block.column("copy").take(take), pa.array(word, pa.binary()), pa.array(paths, pa.binary())]
            columns += [pa.array(np.concatenate([np.full(len(found), -1), place]), pa.int32()), pa.array(np.concatenate([np.zeros(len(found)), path[here]]).astype(np.int32))]
            columns += [pa.array(np.concatenate([sizes - np.add.reduceat(rare.astype(np.int64), starts), blank]).astype(np.int64))]
            columns += [pa.array(np.concatenate([x, blank])) for x in (within, base - norm * sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "word", "path", "place", "ending", "known", "within", "base"])

    schema = f"id {kind}, copy long, word binary, path binary, place int, ending int, known long, within double, base double"
    found = rows.mapInArrow(run, schema).join(words, "word", "left").repartition("id", "copy")
    whole, own = F.col("place") < 0, F.coalesce("class", "ending")
    unseen = F.element_at(F.array(*map(F.lit, model.unseen.tolist())), own + 1)
    total = F.element_at(F.array(*map(F.lit, model.totals.tolist())), own + 1)
    within = F.when(F.col("n").isNull(), unseen).otherwise(F.log10((F.col("n") - model.discount) / total))
    copies = F.sum(whole.cast("long"))
    sums = found.groupBy("id", "copy").agg(
        copies.alias("copies"),
        F.first("path", ignorenulls=True).alias("path"),
        F.collect_list(F.when(~whole, F.col("place"))).alias("places"),
        F.collect_list(F.when(~whole, own)).alias("classes"),
        (F.sum(F.when(whole, F.col("known")).otherwise(F.col("n").isNotNull().cast("long"))) / copies).cast("long").alias("n_known"),
        (F.sum(F.when(whole, F.col("base")).otherwise(F.log10(F.coalesce("n", F.lit(0)) + 0.1))) / copies).alias("base_score"),
        (F.sum(F.when(whole, F.col("within")).otherwise(within)) / copies).alias("within"),
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, starts, _ = joined_paths(batch)
            places = batch.column("places")
            path = path.copy()
            path[np.repeat(starts, places.value_lengths().to_numpy()) + places.flatten().to_numpy()] = batch.column("classes").flatten().to_numpy()
            cut = pa.array([path[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(path)], strict=True)], pa.binary())
            kept = ["id", "copies", "n_known", "base_score", "within"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), cut], [*kept, "path"])

    return sums.drop("copy").mapInArrow(fill, f"id {kind}, copies long, n_known long, base_score double, within double, path binary")


def joined_paths(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All paths of a batch in a row, where each begins, and their lengths."""
    paths = batch.column("path").to_pylist()
    sizes = np.array([len(p) for p in paths], np.int64)
    return np.frombuffer(b"".join(paths), np.uint8), np.cumsum(sizes) - sizes, sizes


def steps_of(path: np.ndarray) -> np.ndarray:
    """Numbers of the class pairs along joined paths. Each ends with class 0, after which the next begins."""
    return np.concatenate([[0], path[:-1]]).astype(np.int64) * CLASSES + path


def learn_steps(traces: DataFrame, model: ClassModel) -> np.ndarray:
    """log10 P(class | previous class), from the paths of the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES * CLASSES)
        for batch in batches:
            if len(batch):
                path, _, sizes = joined_paths(batch)
                sums += np.bincount(steps_of(path), np.repeat(batch.column("copies").to_numpy(), sizes), len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums.astype(np.int64))], ["step", "n"])

    steps = traces.select("copies", "path").mapInArrow(run, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    joint = np.zeros(CLASSES * CLASSES)
    joint[steps["step"].to_numpy()] = steps["n"].to_numpy()
    joint = joint.reshape(CLASSES, CLASSES)
    share = (model.totals + 0.5) / (model.totals + 0.5).sum()
    return np.log10((joint + PRIOR * share) / (joint.sum(axis=1, keepdims=True) + PRIOR))


def score_traces(traces: DataFrame, follows: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """Id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) of every row.

    ``base_score`` takes each token alone, with 0.1 added to its count. Null and empty texts consist of
    the end alone. Repeated rows get equal scores.
    """
    kind = traces.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                path, starts, sizes = joined_paths(batch)
                score = np.add.reduceat(follows.ravel()[steps_of(path)], starts) + batch.column("within").to_numpy()
                columns = [batch.column("id"), pa.array(sizes), batch.column("n_known"), batch.column("base_score"), pa.array(score), batch.column("copies")]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score", "copies"])

    found = traces.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double, copies long")
    one = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return one.drop("copies", "copy").withColumnRenamed("id", id_col)


def load_document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from nine tenths of them; ``held_out`` marks the others."""

    def held_out(column: str) -> F.Column:
        return F.coalesce(F.crc32(F.col(column).cast("string")) % 10 == 0, F.lit(False))

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    texts = docs.where(~held_out("doc_id")).select("text")
    folder = work_folder(spark, "word-counts")
    texts.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder)
    model, words = learn_classes(texts, spark.read.parquet(folder))
    folder = work_folder(spark, "class-paths")
    trace_texts(docs, model, words).write.parquet(folder)
    traces = spark.read.parquet(folder)
    found = score_traces(traces, learn_steps(traces.where(~held_out("id")), model))
    return found.withColumn("held_out", held_out("doc_id")).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
