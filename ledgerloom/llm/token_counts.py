"""Token counts of whole texts for a byte-level BPE vocabulary, without making their ids.

Pieces never cross the border of a pre-token, so a text has as many tokens as its pre-tokens have
together. Each distinct pre-token is counted once by the tokenizers library. Its count then joins
the pre-token frequencies of every document. Most words of a corpus repeat, so the
costly merging runs for a small part of the text. The table of counts is built inside each worker
and never shuffled: a frequent word costs one entry per worker, not one row per document.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import map_texts, read_table, stage_table, tokenizer_path

# Unicode's White_Space characters.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A run of other characters with the blank before it, or white space up to that blank. The
#: library's own pattern cuts these further, never across.
PRE_TOKENS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


@cache
def counter_of(path: str) -> tuple[Callable[[list[str]], list[int]], re.Pattern | None]:
    """What counts the tokens of words for the vocabulary at ``path``, and its special strings."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    state = json.loads(library.to_str())
    split = state["pre_tokenizer"] or {}
    added = state["added_tokens"]
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or state["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{path} has special strings that reach into their surroundings")
    strings = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)

    def learn(words: list[str]) -> list[int]:
        return [len(e.ids) for e in library.encode_batch_fast(words, add_special_tokens=False)]

    return learn, re.compile("|".join(strings)) if strings else None


def count_tokens(texts: list[str], path: str) -> list[int]:
    """Tokens of each text. A special string inside a text counts as one token."""
    learn, special = counter_of(path)
    table = stage_table(("tokens", path), learn)
    found, extra = [], []
    for text in texts:
        parts = special.split(text) if special else [text]
        found.append(PRE_TOKENS.findall(text) if len(parts) == 1 else [w for p in parts for w in PRE_TOKENS.findall(p)])
        extra.append(len(parts) - 1)
    table.cover(found)
    return [more + sum(table[w] * n for w, n in Counter(words).items()) for words, more in zip(found, extra, strict=True)]


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    Null and empty texts have no bytes and no tokens. Repeated rows and rows without an id are
    counted like all others. No begin or end tokens are added and nothing is cut.
    """

    def score(texts: list[str]) -> dict[str, list]:
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": count_tokens(texts, tokenizer_file)}

    counted = map_texts(docs, score, "n_bytes long, n_tokens long", id_col, text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def load_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents for the 50k byte-level vocabulary."""
    return token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
