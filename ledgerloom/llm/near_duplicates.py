"""Near duplicates by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

A document is the set of its word shingles, and its sketch has a byte of the least shingle under each of
many hash functions. Down each of several random trees documents branch by those bytes, so that two stay
together at a branching with a probability equal to their similarity. Nodes that are still large branch
on by themselves, and small ones are compared exhaustively by their sketches. Nodes whose documents are
all connected already are left. The number of trees gives the recall.

What the sketches connect is then compared on the full sets, in groups of bounded size. Equal sets count
as one document until the end. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.components import components
from ledgerloom.llm.texts import WordTable, read_table, text_blocks
from ledgerloom.session import cut_lineage

#: Hash functions of a sketch, from which every tree draws its own.
FUNCTIONS = 256
#: Chance, at most, that a pair just at the threshold meets in no tree, and that its sketches look too different.
MISSED = 1e-4
#: Similarity of unrelated documents, at most, for which nodes stay small.
UNRELATED = 0.05
#: Trees whose nodes are compared first, so that the others can leave what these connect.
FIRST_TREES = 4
#: Documents of a node that are compared with each other; larger nodes branch on.
NODE_DOCS = 2_000
#: Documents that one task compares with each other.
GROUP_DOCS = 2_000
#: Documents that all tasks of a larger group share, to join what they find.
GUIDES = 4


def agreements(percent: int) -> list[float]:
    """The chance that sketches of two sets with this similarity agree in 0, 1, 2 ... functions."""
    same = percent / 100
    return [comb(FUNCTIONS, k) * same**k * (1 - same) ** (FUNCTIONS - k) for k in range(FUNCTIONS + 1)]


def tree_shape(n: int, percent: int) -> tuple[int, int]:
    """Depth at which nodes of ``n`` unrelated documents are small, and number of trees.

    All trees draw from the same functions, so the chance of a missed pair is taken over the number of
    functions in which its sketches agree.
    """
    depth = max(2, ceil(log(400 * max(n, 1)) / -log(UNRELATED)))
    chances = [(chance, 1 - comb(k, depth) / comb(FUNCTIONS, depth)) for k, chance in enumerate(agreements(percent))]
    trees = 1
    while sum(chance * apart**trees for chance, apart in chances) > MISSED:
        trees += 1
    return depth, trees


def least_agreement(percent: int) -> int:
    """Functions in which the sketches of a pair at the threshold agree, but for a chance of ``MISSED``."""
    below = np.cumsum(agreements(percent))
    return int(np.searchsorted(below, MISSED))


def shingle_sets(texts: list[str], words: int, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles, ascending and distinct, one text after the other; and their numbers.

    A-Z read as lower case. A text with fewer words has one shingle of all of them, an empty one none.
    """
    found = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    table.cover(found)
    sets = []
    for own in found:
        hashes = np.fromiter(map(table.__getitem__, own), np.uint64, len(own))
        width = min(words, len(own))
        mixed = np.full(len(own) - width + 1 if width else 0, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ hashes[k : len(own) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        sets.append(np.unique(mixed))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def word_hashes() -> WordTable:
    return WordTable(lambda words: [xxh3_64_intdigest(w) for w in words])


def sketch_sets(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``FUNCTIONS`` bytes for each set. ``starts`` has where the non-empty sets begin."""
    salts = np.random.default_rng(7).integers(0, 1 << 63, (2, FUNCTIONS), np.uint64)
    out = np.empty((len(starts), FUNCTIONS), np.uint8)
    for k, (a, b) in enumerate(salts.T):
        least = np.minimum.reduceat((values ^ a) * (b | np.uint64(1)), starts)
        out[:, k] = (least * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(56)
    return out


def read_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, FUNCTIONS)


def place(sets: DataFrame, depth: int, trees: int) -> DataFrame:
    """``node``, ``id`` and ``component`` of every set in every tree, ``depth`` branchings below its root."""
    pick = np.random.default_rng(11)
    paths = [pick.choice(FUNCTIONS, depth, replace=False) for _ in range(trees)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = read_sketches(batch.column("sketch")).astype(np.uint64)
            for tree, path in enumerate(paths):
                node = np.full(len(sketches), tree, np.uint64)
                for function in path:
                    node = ((node << np.uint64(8)) ^ (node >> np.uint64(56)) ^ sketches[:, function]) * np.uint64(0x9E3779B97F4A7C15)
                    node ^= node >> np.uint64(29)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("id"), batch.column("component")], ["node", "id", "component"])

    return sets.select("id", "component", "sketch").mapInArrow(run, "node long, id long, component long")


def branch(rows: DataFrame, percent: int) -> DataFrame:
    """Send the documents of each node (``node``, ``id``, ``component``, ``sketch``) on to its children.

    The node itself chooses one function or more, so many on average that a pair at the threshold is
    expected to share one child.
    """
    chosen = F.floor(F.lit(100 / percent) + F.pmod(F.xxhash64("node"), F.lit(1000)) / 1000).cast("int")
    turns = rows.withColumn("turn", F.explode(F.sequence(F.lit(1), chosen)))
    function = F.pmod(F.xxhash64("node", "turn"), F.lit(FUNCTIONS)).cast("int") + 1
    return turns.select(F.xxhash64("node", "turn", F.substring("sketch", function, F.lit(1))).alias("node"), "id", "component")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``group``, in tables that split no group."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("group").to_numpy()
        if groups[-1] != last:
            cut = int(np.searchsorted(groups, groups[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, last, batch = [], groups[-1], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def compare_sketches(rows: DataFrame, least: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents of a ``group`` whose sketches agree in ``least`` functions.

    Links inside a ``component`` are known already and stay out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids, groups, sketches = table["id"].to_numpy(), table["group"].to_numpy(), read_sketches(table["sketch"])
            root = np.arange(len(ids))
            cuts = np.flatnonzero(np.diff(groups)) + 1
            for left in np.split(root.copy(), cuts):
                while len(left) > 1:
                    first, queue, left = left[0], [left[0]], left[1:]
                    while queue and len(left):
                        near = (sketches[left] == sketches[queue.pop()]).sum(axis=1) >= least
                        root[left[near]] = first
                        queue += left[near].tolist()
                        left = left[~near]
            component = table["component"].to_numpy()
            found = np.flatnonzero(component != component[root])
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]])], ["a", "b"])

    return rows.select("group", "id", "component", "sketch").repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def find_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of all sets (``id``, ``sketch``) that have others alike by their sketches.

    The nodes of a few trees are compared first, then those of all trees, then the children of nodes that
    are still large. Each time only nodes stay whose documents are not all connected. A large node is dealt
    over parts that share a few guides, which connects a large group of similar documents at once.
    """
    depth, trees = tree_shape(sets.count(), percent)
    known = sets.sparkSession.createDataFrame([], "id long, component long")
    large, turn = None, 0
    while True:
        named = sets.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        if turn < 2:
            nodes = place(named, depth, trees if turn else min(trees, FIRST_TREES))
        else:
            nodes = branch(large.join(named, "id"), percent)
        mixed = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        rows = cut_lineage(nodes.join(mixed.select("node", "n"), "node").select("node", "id", "component", "n"))
        parts = F.ceil(F.col("n") / NODE_DOCS)
        guide = (parts > 1) & (F.pmod(F.xxhash64("id", F.lit(turn), F.lit(1)), F.col("n")) < GUIDES)
        part = F.explode(F.when(guide, F.sequence(F.lit(1).cast("long"), parts)).otherwise(F.array(F.pmod(F.xxhash64("id", F.lit(turn)), parts) + 1)))
        groups = rows.select("node", "id", "component", part.alias("part")).select(F.xxhash64("node", "part").alias("group"), "id", "component")
        links = cut_lineage(compare_sketches(groups.join(sets, "id"), least_agreement(percent)))
        if not links.isEmpty():
            known = components(links.unionByName(known.select(F.col("id").alias("a"), F.col("component").alias("b"))))
        large, turn = rows.where(F.col("n") > NODE_DOCS).select("node", "id"), turn + 1
        if turn > 1 and large.isEmpty():
            return known


def linked_groups(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it is connected to by links of at least ``percent`` similarity.

    A set is compared only with those that no link has reached yet, so a large group of similar sets
    takes little longer than reading it.
    """
    root = np.arange(len(sizes))
    tokens = np.unique(values, return_inverse=True)[1]
    left = np.flatnonzero(sizes)
    ends = np.cumsum(sizes)
    own = [tokens[b - n : b] for b, n in zip(ends, sizes, strict=True)]
    flat, length = tokens, sizes[left]
    mark = np.zeros(len(tokens) and tokens.max() + 1, bool)
    while len(left) > 1:
        first, queue = left[0], [left[0]]
        flat, left, length = flat[length[0] :], left[1:], length[1:]
        while queue and len(left):
            one = own[queue.pop()]
            mark[one] = True
            shared = np.add.reduceat(mark[flat], np.cumsum(length) - length, dtype=np.int64)
            mark[one] = False
            near = 100 * shared >= percent * (len(one) + length - shared)
            if near.any():
                root[left[near]] = first
                queue += left[near].tolist()
                flat, left, length = flat[np.repeat(~near, length)], left[~near], length[~near]
    return root


def compare_groups(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full sets within each group of ``rows`` (group, id, text); links as ``a``, ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, group, ids, parts = word_hashes(), None, [], []

        def links() -> pa.RecordBatch:
            values, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
            root, own = linked_groups(values, sizes, percent), np.array(ids, np.int64)
            found = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(own[found]), pa.array(own[root[found]])], ["a", "b"])

        for block, texts in text_blocks(batches):
            groups = block.column("group").to_pylist()
            cuts = [0, *(k for k in range(1, len(groups)) if groups[k] != groups[k - 1]), len(groups)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if groups[a] != group and len(ids) > 1:
                    yield links()
                if groups[a] != group:
                    group, ids, parts = groups[a], [], []
                ids += block.column("id").slice(a, b - a).to_pylist()
                parts.append(shingle_sets(texts[a:b], words, table))
        if len(ids) > 1:
            yield links()

    return rows.repartition("group").sortWithinPartitions("group", "id").select("group", "id", "text").mapInArrow(run, "a long, b long")


def find_links(candidates: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all similar texts among the ``candidates`` (``id``, ``component``).

    Groups beyond ``GROUP_DOCS`` are dealt over several tasks that share a few guides. Whoever is then
    not connected to the group's largest part is compared with all of the group, again in parts.
    """
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / GROUP_DOCS).cast("int")
    members = cut_lineage(candidates.join(sizes, "component").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")))

    def name(*columns) -> F.Column:
        return F.concat_ws("/", "component", *columns).alias("group")

    guide = (F.col("parts") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < GUIDES)
    every = F.explode(F.when(guide, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part")))
    tasks = members.select("component", "id", every.alias("part")).select(name("part"), "id")
    links = cut_lineage(compare_groups(tasks.join(texts, "id"), words, percent))
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    joined = large.join(components(links).withColumnRenamed("component", "found"), "id", "left").withColumn("found", F.coalesce("found", "id"))
    joined = cut_lineage(joined)
    main = joined.groupBy("component", "found").count().groupBy("component").agg(F.max_by("found", F.struct("count", "found")).alias("main"))
    apart = joined.join(main, "component").withColumn("apart", F.col("found") != F.col("main"))
    others = apart.where("apart").groupBy("component").agg(F.ceil(F.count("*") / GROUP_DOCS).cast("int").alias("turns"))
    apart = apart.join(others, "component").withColumn("turn", F.pmod(F.xxhash64("id", F.lit(2)), "turns").cast("int"))
    # each part of the group meets each part of those still apart
    met = apart.withColumn("turn_", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).select(name("part", "turn_"), "id")
    asked = apart.where("apart").withColumn("part_", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(name("part_", "turn"), "id")
    again = met.unionByName(asked).distinct()
    return links.unionByName(compare_groups(again.join(texts, "id"), words, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked where 100 * intersection >= percent * union. ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the row that has it. Texts that are null or without a word
    have no shingles and no links. Rows that share an id are one document; rows without an id are linked
    with nothing and kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for block, texts in text_blocks(batches):
            values, sizes = shingle_sets(texts, words, table)
            ends = np.cumsum(sizes)
            full = np.flatnonzero(sizes)
            sketches: list = [None] * len(sizes)
            if len(full):
                for k, own in zip(full, sketch_sets(values, (ends - sizes)[full]), strict=True):
                    sketches[k] = own.tobytes()
            same = [blake2b(values[b - n : b].tobytes(), digest_size=16).digest() for b, n in zip(ends, sizes, strict=True)]
            columns = [block.column("id"), pa.array(sizes), pa.array(same, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "same", "sketch"])

    described = cut_lineage(rows.mapInArrow(describe, "id long, n_shingles long, same binary, sketch binary"))
    linkable = described.where("id is not null and n_shingles > 0")
    first = cut_lineage(linkable.groupBy("same").agg(F.min_by(F.struct("id", "sketch"), "id").alias("one")).select("same", "one.id", "one.sketch"))
    candidates = find_candidates(first.select("id", "sketch"), percent)
    links = find_links(candidates, rows.where("id is not null"), words, percent)
    # a row's own id leads to its set's first id, and on to the smallest
    copies = linkable.select("id", "same").join(first.select("same", F.col("id").alias("first")), "same").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(copies))
    out = described.select("id", "n_shingles").join(found, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def load_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=2)
