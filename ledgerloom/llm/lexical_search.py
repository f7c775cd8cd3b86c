"""Ranked lexical search: for each query the documents that share its rarest terms most often.

Documents are reduced to the terms that any query holds. Each task places its documents in tries, the commonest
terms first, so that documents with the same common terms share a path. A node knows the largest frequency
of every term below it and the smallest length norm; together they bound every score in its subtree. Each
query descends depth first, best child first, and leaves out subtrees that can't reach its current results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import read_table, text_blocks
from ledgerloom.session import cut_lineage

#: Queries that are searched for at a time. Each block of them reads the documents once.
QUERY_BLOCK = 1_000
#: Documents in one trie, and in a node that is not divided further.
TRIE_DOCS = 8_192
LEAF_DOCS = 32

#: Letters, digits and everything beyond ASCII belong to terms; A-Z read as lower case.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def term_counts(text: str | None) -> Counter:
    """Terms of a text, ``[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+`` with A-Z in lower case, in UTF-8."""
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split())


def gain(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's occurrences bring, before its weight; grows with ``tf`` and falls with ``norm``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * norm)


class Trie:
    """Documents by their terms in order of frequency, with bounds for each subtree."""

    def __init__(self, ids: list, norms: np.ndarray, terms: list[np.ndarray], tfs: list[np.ndarray], width: int):
        order = sorted(range(len(ids)), key=lambda d: terms[d].astype(">i4").tobytes())
        self.ids, self.norms = [ids[d] for d in order], norms[order]
        self.sizes = np.array([len(terms[d]) for d in order], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.terms = np.concatenate([np.zeros(0, np.int64), *(terms[d] for d in order)])
        self.tfs = np.concatenate([np.zeros(0, np.int64), *(tfs[d] for d in order)])
        self.spans, self.children = [(0, len(ids))], [[]]
        deep = [(0, 0)]
        while deep:
            node, depth = deep.pop()
            start, stop = self.spans[node]
            if stop - start <= LEAF_DOCS:
                continue
            at = self.ends[start:stop] - self.sizes[start:stop] + depth
            own = np.where(depth < self.sizes[start:stop], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            cuts = [start, *(np.flatnonzero(np.diff(own)) + start + 1).tolist(), stop]
            if own[0] == own[-1] == -1:  # all alike; no term divides them further
                continue
            if len(cuts) == 2:
                deep.append((node, depth + 1))
                continue
            # neighbours with few documents share a node, so that nodes don't outnumber documents
            groups, first = [], start
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b - a > LEAF_DOCS:
                    groups += [(first, a, depth)] if a > first else []
                    groups.append((a, b, depth + 1))
                    first = b
                elif b - first > LEAF_DOCS:
                    groups += [(first, a, depth)] if a > first else []
                    first = a
            groups += [(first, stop, depth)] if stop > first else []
            for a, b, below in groups:
                self.children[node].append(len(self.spans))
                deep.append((len(self.spans), below))
                self.spans.append((a, b))
                self.children.append([])
        self.children = [np.array(c, np.int64) for c in self.children]
        self.most = np.zeros((len(self.spans), width), np.int32)
        self.least = np.array([self.norms[a:b].min(initial=1 << 60) for a, b in self.spans])
        for node in range(len(self.spans) - 1, -1, -1):  # children come behind their parent
            below = self.children[node]
            if len(below):
                self.most[node] = self.most[below].max(axis=0)
            else:
                a, b = self.spans[node]
                part = slice(self.ends[a] - self.sizes[a], self.ends[b - 1]) if b > a else slice(0, 0)
                np.maximum.at(self.most[node], self.terms[part], self.tfs[part])

    def search(self, weights: np.ndarray, own: np.ndarray, k: int, best: list[tuple]) -> list[tuple]:
        """The ``k`` best of ``best`` and all documents here, as (-score, id), for a query's term weights."""
        stack = [(None, 0)]
        while stack:
            bound, node = stack.pop()
            if bound is not None and len(best) == k and bound < -best[-1][0]:
                continue
            below = self.children[node]
            if len(below):
                bounds = gain(self.most[below][:, own].astype(np.int64), self.least[below][:, None]) @ weights[own]
                promising = np.flatnonzero(bounds > 0)
                order = promising[np.argsort(bounds[promising], kind="stable")]
                stack += zip(bounds[order].tolist(), below[order].tolist(), strict=True)
                continue
            a, b = self.spans[node]
            start = self.ends[a] - self.sizes[a] if b > a else 0
            part = slice(start, self.ends[b - 1]) if b > a else slice(0, 0)
            hit = np.flatnonzero(weights[self.terms[part]])
            if not len(hit):
                continue
            doc = a + np.searchsorted(self.ends[a:b] - start, hit, side="right")
            scores = np.zeros(b - a, np.int64)
            hit += start
            np.add.at(scores, doc - a, weights[self.terms[hit]] * gain(self.tfs[hit], self.norms[doc]))
            enough = -best[-1][0] if len(best) == k else 1
            found = np.flatnonzero(scores >= enough).tolist()
            if found:
                best = sorted(best + [(-int(scores[d]), self.ids[a + d]) for d in found], key=rank_key)[:k]
        return best


def rank_key(entry: tuple) -> tuple:
    """Highest score first, then the smallest id; a missing id comes last."""
    return entry[0], entry[1] is None, entry[1] if entry[1] is not None else 0


def reduced_documents(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Of every document ``id``, ``n`` (its terms with repeats), and the ``terms`` that queries hold with their ``tfs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for block, texts in text_blocks(batches):
            n, terms, tfs = [], [], []
            for text in texts:
                counts = term_counts(text)
                shared = [t for t in counts if t in known]
                n.append(counts.total())
                terms.append([vocabulary[t] for t in shared])
                tfs.append([counts[t] for t in shared])
            columns = [pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([block.column("id"), *columns], ["id", "n", "terms", "tfs"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n long, terms array<int>, tfs array<int>")


def search_block(docs: DataFrame, queries: list[Counter], first: int, k: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of each task for some queries: ``query`` (their number, from ``first``), ``id`` and ``score``."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    reduced = cut_lineage(reduced_documents(docs, vocabulary, id_col, text_col).where("n > 0"))
    many, length = reduced.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    counts = reduced.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row per query term
    df[counts["term"].to_numpy()] = counts["count"].to_numpy()
    weight = [floor(1000 * log((2 * many + 2) / (2 * d + 1))) for d in df.tolist()]
    place = np.empty(len(df), np.int64)  # terms by frequency
    place[np.argsort(-df, kind="stable")] = np.arange(len(df))
    wanted = []
    for query in queries:
        terms = np.array([vocabulary[t] for t in query], np.int64)
        wanted.append((place[terms], np.array([weight[vocabulary[t]] * c for t, c in query.items()], np.int64)))
    kind = reduced.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        held: list[pa.RecordBatch] = []
        width = len(place)

        def search() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            norms = 25 + 75 * rows["n"].to_numpy() * many // length
            terms, tfs = [], []
            for t, c in zip(rows["terms"], rows["tfs"], strict=True):
                own, often = place[t.values.to_numpy()], c.values.to_numpy().astype(np.int64)
                order = np.argsort(own)
                terms.append(own[order])
                tfs.append(often[order])
            trie = Trie(rows["id"].to_pylist(), norms, terms, tfs, width)
            for q, (own, weights) in enumerate(wanted):
                if len(own):
                    dense[own] = weights
                    best[q] = trie.search(dense, own, k, best[q])
                    dense[own] = 0

        dense = np.zeros(width, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TRIE_DOCS):
                held.append(batch.slice(at, TRIE_DOCS))
                if sum(b.num_rows for b in held) >= TRIE_DOCS:
                    search()
        if held:
            search()
        rows = [(first + q, i, -s) for q, found in enumerate(best) for s, i in found]
        if rows:
            query, ids, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(ids).cast(id_type), pa.array(scores, pa.int64())], ["query", "id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(reduced.schema["id"].dataType)
    return reduced.mapInArrow(run, f"query long, id {kind}, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for the text of each item: item id, ``rank`` from 1, document id and ``score``.

    A score sums, over the item's terms with repeats, the term's weight times a share that grows with its
    occurrences and falls with the document's length. A weight is higher for terms of fewer documents.
    Only documents with a score above 0 are listed, equal scores by ascending id.

    Null and empty texts have no terms: such items find nothing, and such documents are never found nor
    counted. Rows that share an id are ranked apart, and an item that occurs twice is answered twice. Empty
    tables give no rows; other columns are ignored.

    Items are read in blocks of ``QUERY_BLOCK``; their terms and results are all that the driver sees.
    """
    spark = docs.sparkSession
    numbers, found = [], []
    queries: list[Counter] = []

    def search() -> None:
        found.append(cut_lineage(search_block(docs, queries, len(numbers) - len(queries), k, id_col, text_col)))
        queries.clear()

    for item, text in items.select(item_col, F.col(text_col).cast("string")).toLocalIterator():
        numbers.append((len(numbers), item))
        queries.append(term_counts(text))
        if len(queries) == QUERY_BLOCK:
            search()
    if queries or not found:
        search()
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    top = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(numbers, f"query long, item {items.schema[item_col].dataType.simpleString()}")
    return top.join(names, "query").select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def load_ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
