"""Preference records and source mixing on small made-up rows."""

from __future__ import annotations

from stratum.llm.preferences import preference_records
from stratum.llm.source_mixing import mixed, quotas, schedule


def test_schedule_stays_within_one_block():
    weights = {"a": 5.0, "b": 3.0, "c": 1.0, "d": 0.7, **{f"s{i}": 0.01 for i in range(20)}}
    slots = quotas(weights)
    placed, period = schedule(slots), sum(slots.values())
    assert sorted(x for s in placed.values() for x in s) == list(range(period))
    for source, at in placed.items():
        served = 0
        for t in range(period):
            served += t in at
            assert abs(served - slots[source] * (t + 1) / period) < 1


def test_mixture_keeps_every_row_and_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 3 else "small") for i in range(3000)] + [(None, None, None), (7, "x" * 10, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'old' as slot")
    got = mixed(docs, {"big": 1.0, "small": 1.0}, block_chars=100).orderBy("slot", "place").collect()
    assert len(got) == len(rows) and {r.source for r in got} == {"big", "small", None}
    head = [r.source for r in got[:1000]]
    assert abs(head.count("small") - 500) <= 25
    assert mixed(docs.limit(0)).count() == 0


def test_preferences_share_the_prompt_once(spark):
    # Made-up chat turns.
    turns = [(1, c, n, role, text) for c in (True, False) for n, role, text in
             [(0, "system", "be kind"), (1, "user", "hi"), (2, "assistant", "good" if c else "bad")]]
    turns += [(1, True, 3, "user", None), turns[0], (2, True, 0, None, "alone"), (3, None, 0, "user", "x")]
    turns += [(4, c, None, "user", "same") for c in (True, False)]
    got = {r.pair_id: r for r in preference_records(spark.createDataFrame(
        turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    r = got[1]
    assert r.prompt == "<|system|>\nbe kind<|end|>\n<|user|>\nhi<|end|>\n" and r.prompt_turns == 2 and r.differs
    assert [tuple(x) for x in r.rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert [x.trained for x in r.chosen] == [False, True, False, False]
    assert set(got) == {1, 2, 4} and got[2].rejected == [] and got[2].prompt == "" and not got[4].differs
