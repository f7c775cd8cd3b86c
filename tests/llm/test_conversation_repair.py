"""Conversation repair against all possible edits, and its reports on odd rows. All turns are made up."""

import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.conversation_repair import BLANK, DUPLICATE, TRUNCATED, lightest_repair, repair_conversations, repair_digests

INSERTS = ["", "u", "a", "uu", "ua", "au", "aa"]


def cheapest(initials, faults):
    """Cost and edits of the best repair among all with at most two inserted turns."""
    found = []
    for edits in itertools.product("KuaD", repeat=len(initials)):
        if any(f in (BLANK, DUPLICATE) and e != "D" for f, e in zip(faults, edits)):
            continue
        cost = sum({"K": 0, "D": 2}.get(e, 1) + 5 * (f == TRUNCATED and e != "D") for f, e in zip(faults, edits))
        for added in itertools.product(INSERTS, repeat=len(initials) + 1):
            count = sum(map(len, added))
            if count > 2:
                continue
            out, audit = added[0], "I" * len(added[0])
            for initial, edit, more in zip(initials, edits, added[1:]):
                out += {"K": initial, "D": ""}.get(edit, edit) + more
                audit += {"u": "R", "a": "R"}.get(edit, edit) + "I" * len(more)
            if re.fullmatch("(s?(ua)+)?", out):
                found.append((cost + 5 * count, audit))
    return min(found)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suat "), st.sampled_from([None, None, BLANK, DUPLICATE, TRUNCATED])), max_size=3))
def test_repair_is_the_cheapest_and_first_by_its_edits(turns):
    initials, faults = [t[0] for t in turns], [t[1] for t in turns]
    cost, steps = lightest_repair(initials, faults)
    assert (cost, "".join(edit for edit, _ in steps)) == cheapest(initials, faults)


def rows(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")


def test_reports_on_faulty_conversations(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two?"),
        (3, None, None, None), (3, 4, "assistant", "broken off"),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    ]
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(rows(spark, turns).selectExpr("*", "role as audit", "turn as id"), ids).collect()}
    assert found.keys() == {1, 2, 3, None, 9}
    assert (found[1].audit, found[1].cost, found[1].illegal, found[None].audit) == ("KK", 0, 0, "KK")
    assert (found[2].audit, found[2].cost, found[2].gaps, found[2].duplicate, found[2].illegal) == ("KDR", 3, 2, 1, 2)
    assert [(t.role, t.text) for t in found[2].repaired] == [("user", "One."), ("assistant", "Two?")]
    assert (found[3].audit, found[3].cost, found[3].blank, found[3].truncated, found[3].gaps) == ("DD", 4, 1, 1, 0)
    assert (found[9].audit, found[9].cost, found[9].repaired) == ("", 0, [])


def test_digest_of_repaired_turns(spark):
    turns = rows(spark, [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "user", " ")])
    joined = spark.sql("select sha2('user:Hi.\nassistant:Hello!', 256) a, sha2('', 256) b").first()
    found = {r.conv_id: r.repaired_sha256 for r in repair_digests(repair_conversations(turns)).collect()}
    assert found == {1: joined.a, 2: joined.b}


def test_long_and_empty_conversations(spark):
    many = rows(spark, [(1, n, "user", f"{n} " + "word " * 500 + ".") for n in range(2_001)])
    found = repair_conversations(many).first()
    assert (found.cost, found.audit[:3], len(found.repaired)) == (1_002, "DKR", 2_000)
    assert repair_conversations(many.limit(0)).count() == 0
