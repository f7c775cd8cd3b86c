"""Packing: every token in its place, few sequences, and ids equal to the library's."""

import bisect
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from ledgerloom.llm.texts import WordTable, tokenizer_path


def expand(plan: packing.SequencePlan, counts: dict[int, int]) -> list[list[tuple[int, int]]]:
    """(offset, length) of all pieces of each sequence, with the plan followed piece by piece."""
    out: list = [[] for _ in range(plan.sequences)]
    by_length: dict = {}
    for row in sorted(plan.places):
        by_length.setdefault(row[0], []).append(row)
    for length, n in counts.items():
        for rank in range(n):
            _, first, sequence, each, offset = [p for p in by_length[length] if p[1] <= rank][-1]
            out[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    return out


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        bisect.insort(rooms, room - length)
    return len(rooms)


def test_plans_are_gapless_and_tight():
    pick = random.Random(1)
    for case in range(60):
        capacity = pick.choice([16, 100, 4096])
        top = pick.choice([capacity // 8 + 1, capacity // 2, capacity])
        counts = Counter(pick.randint(1, top) for _ in range(pick.randint(0, 600)))
        if case % 3 == 0 and counts:
            counts[pick.choice(list(counts))] += 500
        plan = packing.plan_sequences(counts, capacity)
        for pieces in expand(plan, counts):
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert 0 < end <= capacity
        assert plan.sequences <= 1.05 * best_fit_decreasing(counts, capacity) + 2, (capacity, top)


def test_pieces_hold_the_librarys_ids(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # made-up texts with special strings, odd blanks and combining characters
    texts = ["Hello, World's end", None, "", " \x1c a b́ ́c ΑΣ Σ <|endoftext|>x", "lorem ipsum, " * 9_000, "Hello, World's end"]
    docs = spark.createDataFrame([(k % 5, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, offset string")
    packed = packing.pack_pieces(packing.token_pieces(docs, path))
    got: dict = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length <= packing.CAPACITY and r.start == r.piece * packing.CAPACITY
        got.setdefault(r.doc_id, []).extend(ids)
    for k, text in enumerate(texts[:5]):
        want = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert got[k] == (want * 2 if k == 0 else want), text
    whole = packing.packed_sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(map(len, got.values()))
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_ids_of_odd_texts():
    path = tokenizer_path("word_bpe_49k.json")
    library, table, pick = Tokenizer.from_file(path), WordTable(packing.encoder_of(path)), random.Random(6)
    # made-up fragments around letters, punctuation, contractions and special strings
    parts = ["a", "The", "ing", "'s", "'", "'re", "12", " ", "\n", "\x1c", "\xa0", "é", "e\u0301", "Σ", "—", ",", ".)", "<|endoftext|>", "<|", "İ", "🙂", "_", "\x00", "K"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 10)))
        words = packing.parts_of(text)
        table.cover([words])
        assert np.frombuffer(b"".join(table[w] for w in words), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
