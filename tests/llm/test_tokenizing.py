"""Token counts and piece encoding against the tokenizer libraries themselves."""

import random
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import sentence_pieces, token_counts
from ledgerloom.llm.texts import ENTRY_BYTES, WordTable, tokenizer_path

# made-up fragments: odd blanks, special strings, markers, accents and unassigned characters
PARTS = ["a", "The", "ing", "'s", "'", "12", " ", " ", "  ", "\n", "\t", "\xa0", "　", "▁", "é", "é", "中", "🙂",
         "\x00", "\x1c", "<|endoftext|>", "<s>", "<0x0A>", "՘", "!?", "re", "​"]


def odd_texts(n: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 12))) for _ in range(n)]


def test_counts_equal_the_library():
    path = tokenizer_path("byte_bpe_50k.json")
    texts = odd_texts(20_000)
    library = Tokenizer.from_file(path)
    assert token_counts.count_tokens(texts, path) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_of_null_empty_long_and_repeated_rows(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long_text, "x"), (None, "a b", "x"), (4, "a b", "x"), (4, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.over_limit) for r in got) == [
        (0, 3, False), (1, 0, False), (2, 0, False), (3, 1_000_000, True), (4, 3, False), (4, 3, False)]
    assert token_counts.token_counts(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_encoding_equals_the_library(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [*odd_texts(20_000), "", " ", "   ", "a  "]
    for text, (ids, count, decoded) in zip(texts, sentence_pieces.encode_texts(texts, path), strict=True):
        want = library.encode(text)
        assert (ids, count, decoded) == (",".join(map(str, want)), len(want), library.decode(want)), text
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    got = {r.doc_id: r for r in sentence_pieces.encoding_digests(docs, path).collect()}
    assert (got[1].n_tokens, got[1].ids_sha256, got[1].decoded_sha256) == (0, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert got[2].decoded_sha256 == sha256(b"a b").hexdigest()
    full = {r.doc_id: r for r in sentence_pieces.encode_and_decode(docs, path).collect()}
    assert (full[2].decoded, full[1].ids) == ("a b", "")


def test_word_table_starts_afresh():
    table = WordTable(lambda words: [w * 2 for w in words], most_bytes=3 * ENTRY_BYTES + 20)
    for words in (["a", "b"], ["b", "c", "d"], ["a", "b", "c", "d", "e"]):
        table.cover([words])
        assert all(table[w] == w * 2 for w in words)


def test_word_table_forgets_texts_without_blanks():
    table = WordTable(lambda words: [w.upper() for w in words])
    for n in range(50):
        words = [f"{n}{k}" + "x" * 1_000 for k in range(20)] + ["short"]  # made-up texts of one word each
        table.cover([words])
        assert table[words[0]] == words[0].upper() and len(table) == 21
