"""SentencePiece encoding and decoding by way of a table of distinct marked words.

In such a vocabulary a blank becomes a marker in front of the next word, and no piece holds a
marker behind another character. A text's pieces are therefore those of its marked words, one after
the other. Each distinct marked word is segmented and decoded once per worker by the sentencepiece
library; ids and decoded text are then joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.texts import map_texts, read_table, stage_table, tokenizer_path

MARKER = "▁"

#: Blanks and the word behind them; blanks at the end of a text stay with the last word.
MARKED_WORDS = re.compile(r" +(?:[^ ]+(?: +\Z)?|\Z)")


@cache
def encoder_of(path: str) -> Callable[[list[str]], list[tuple[str, int, str]]]:
    """What finds, for marked words, their ids as text, the number of these, and the decoded word."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    pieces = (library.id_to_piece(i) for i in range(library.get_piece_size()))
    if any(MARKER in p.lstrip(MARKER) for p in pieces):
        raise ValueError(f"{path} has pieces that cross a white-space marker")
    if library.decode(library.encode(" a  b ")) != " a  b ":
        raise ValueError(f"{path} changes white space, so its words depend on each other")

    def learn(words: list[str]) -> list[tuple[str, int, str]]:
        # the library itself marks the start of a text, which stands for the first blank here
        ids = library.encode([w[1:] for w in words])
        return [(",".join(map(str, i)), len(i), t) for i, t in zip(ids, library.decode(ids), strict=True)]

    return learn


def encode_texts(texts: list[str], path: str) -> list[tuple[str, int, str]]:
    """Of each text: its ids as decimal numbers joined by commas, their number, and the decoded text."""
    table = stage_table(("pieces", path), encoder_of(path))
    found = [MARKED_WORDS.findall(" " + text.replace(MARKER, " ")) for text in texts]
    table.cover(found)
    out = []
    for words in found:
        parts = [table[w] for w in words]
        out.append((",".join(p[0] for p in parts), sum(p[1] for p in parts), " ".join(p[2] for p in parts)))
    return out


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``ids`` (decimal, joined by commas), ``n_tokens`` and ``decoded`` of every row.

    Null and empty texts have no ids and decode to an empty text. Begin and end ids are not added.
    """

    def score(texts: list[str]) -> dict[str, list]:
        ids, counts, decoded = zip(*encode_texts(texts, model_file), strict=True)
        return {"ids": list(ids), "n_tokens": list(counts), "decoded": list(decoded)}

    return map_texts(docs, score, "ids string, n_tokens long, decoded string", id_col, text_col)


def encoding_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_and_decode``, with SHA-256 digests in place of ids and decoded text."""

    def score(texts: list[str]) -> dict[str, list]:
        rows = encode_texts(texts, model_file)
        return {
            "n_tokens": [n for _, n, _ in rows],
            "ids_sha256": [sha256(ids.encode()).hexdigest() for ids, _, _ in rows],
            "decoded_sha256": [sha256(text.encode()).hexdigest() for _, _, text in rows],
        }

    return map_texts(docs, score, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def load_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and round trip for the 32k piece vocabulary."""
    return encoding_digests(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
