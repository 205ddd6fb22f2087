"""Text operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stratum.llm import textarrays
from stratum.llm.decontamination import contaminated
from stratum.llm.line_dedup import without_repeated_lines
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.passages import repeated_passages
from stratum.llm.quality_ngrams import quality_by_perplexity
from stratum.llm.quality_rules import quality_rules, statistics
from stratum.llm.token_counts import token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "tab\tand\x0bfeeds\x0cé\xa0x"), (905, "w " * 30_000)]


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Random texts (made up for the tests), some of them edited copies of earlier ones, plus odd rows."""
    rng, vocabulary = random.Random(seed), [a + b for a in "bdfgklmn" for b in ("a", "e", "io", "u", "or.", "an")]
    texts: list[str] = []
    for _ in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 150, 700]))]
        if texts and rng.random() < 0.5:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    return [*enumerate(texts), *ODD]


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "en", "a", 1, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, kept long, n_words string")


def split(text):
    return (text or "").encode().lower().split()


def test_word_hashes_follow_words():
    import pyarrow as pa

    words = textarrays.words_of(pa.array(["Ab c", None, "", "c  ab\n", "abc"]))
    assert words.rows.tolist() == [0, 2, 2, 2, 4, 5]
    a, c, c2, a2, abc = words.hashes.tolist()
    assert a == a2 and c == c2 and len({a, c, abc}) == 3


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_texts(1, 160)
    sets = {}
    for i, text in rows:
        w = split(text)
        k = min(5, len(w))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if w else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates(documents(spark, rows + [rows[0]])).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (
            len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)


def test_near_duplicates_take_missing_ids_and_empty_tables(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (4, text), (3, text), (None, "a text without a twin"), (5, None)]
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, None, True), (None, None, True), (3, 3, True), (4, 3, False), (5, 5, True)], key=str)
    assert near_duplicates(documents(spark, [])).collect() == []


def test_repeated_passages_cover_all_long_repeats(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    shared = [[word() for _ in range(60)] for _ in range(6)]
    rows, planted = [], {}
    for i in range(40):
        before = [word() for _ in range(rng.randint(0, 80))]
        passage = shared[i % 6] if i % 2 else [word() for _ in range(60)]
        rows.append((i, " ".join(before + passage + [word() for _ in range(20)])))
        if i % 2:
            planted[i] = (len(before), len(before) + 60)
    got = {r.doc_id: r for r in repeated_passages(documents(spark, rows + ODD[:5])).collect()}
    assert {i: (r.first_word, r.end_word) for i, r in got.items()} == planted
    assert sum(not r.seen_before for r in got.values()) == len({i % 6 for i in planted})


def test_line_dedup_keeps_first_runs(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\nb\t\n\nc\ny"), (3, "a\nb\ny"), (4, "q\nr\ns\nq\nr\ns\nt"), (5, "a\nb\nc"), *ODD]
    got = {r.doc_id: r for r in without_repeated_lines(documents(spark, rows)).collect()}
    assert got[1].text == "a\nb\nc\nd" and got[2].text == "x\n\ny" and got[3].text == "a\nb\ny"
    assert got[4].text == "q\nr\ns\nt" and got[5].text == "" and got[5].removed_lines == 3
    assert got[900].text is None and all(got[i].text == t for i, t in ODD[1:])


def test_line_dedup_equals_brute_force_on_periodic_lines(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choices("xyz", k=rng.randint(1, 12)))) for i in range(40)] + [(50, "x\ny\nx\ny\nx\nz"), (51, "q\nq\nq\nq\nr")]
    first, want = {}, {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for at in range(len(lines) - 2):
            run = tuple(lines[at:at + 3])
            doc, begin = first.setdefault(run, (i, at))
            gone |= {k for k in range(at, at + 3) if (doc, begin) != (i, at) and (doc != i or k > begin + 2)}
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert want[51] == "q\nq\nq\nr"
    assert {r.doc_id: r.text for r in without_repeated_lines(documents(spark, rows)).collect()} == want


def test_long_lines_are_repeats_by_themselves(spark):
    rng = random.Random(3)
    long = [f"{c} made-up line of more than forty characters" for c in "abc"]
    rows = [(i, "\n".join(rng.choices([*long, *"xyz"], k=rng.randint(1, 9)))) for i in range(60)] + [(70, long[0])]
    first, want = {}, {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for size in (1, 3):
            for at in range(len(lines) - size + 1):
                run = tuple(lines[at:at + size])
                if all(x in long for x in run) == (size == 1):
                    doc, begin = first.setdefault(run, (i, at))
                    gone |= {k for k in range(at, at + size) if (doc, begin) != (i, at) and (doc != i or k >= begin + size)}
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = without_repeated_lines(documents(spark, rows + [rows[5], (None, long[1]), (None, None)])).collect()
    assert {r.doc_id: r.text for r in got if r.doc_id is not None} == want and want[70] == ""
    assert sorted(str(r.text) for r in got if r.doc_id is None) == ["", "None"] and len(got) == len(rows) + 3
    assert without_repeated_lines(documents(spark, rows).limit(0)).count() == 0


def test_decontamination_checks_slots(spark):
    item = ("If Maria buys 12 apples and 12 pears for 3.5 dollars, how many fruits does Maria carry home "
            "in 20 minutes today?")
    rows = [(1, "so. " + item.replace("Maria", "Peter").replace("12", "7").replace("20 minutes", "5 hours") + " end"),
            (2, item.replace("12 pears", "8 pears")), (5, item.replace("12 pears for 3.5", "8 pears for 4").replace(
                "does Maria", "does Peter").replace("20 minutes", "5 hours")), (3, item.upper()[:30]), (4, "x " * 50 + item), (None, item), *ODD]
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contaminated(documents(spark, rows + [rows[3]]), items).collect()}
    assert set(got) == {(1, 10), (2, 10), (4, 10)}
    assert got[4, 10].first_word == 50 and got[4, 10].changed_slots == 0 and got[1, 10].changed_slots > 0
    assert contaminated(documents(spark, rows), items.limit(0)).count() == 0


def test_decontamination_finds_items_of_every_length(spark):
    """Items and texts are made up; every item stands at several offsets, once with its number changed."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = {n: [word() for _ in range(n - 1)] + ["17"] for n in range(3, 20)}
    rows, want = [], set()
    for n, at in itertools.product(items, range(5)):
        copy = items[n][:-1] + ["99"] if at == 2 else items[n]
        rows.append((len(rows), " ".join([word() for _ in range(at)] + copy + [word() for _ in range(30)])))
        want |= {(rows[-1][0], n, at)} if n >= 5 else set()
    numbers = [str(rng.randrange(10**6)) for _ in range(4000)]
    rows += [(500, " ".join(numbers)), (501, " ".join(str(rng.randrange(10**6)) for _ in range(4000)))]
    table = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(90, " ".join(numbers[70:90]))],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in contaminated(documents(spark, rows), table).collect()}
    assert got == want | {(500, 90, 70)}


def test_text_statistics_equal_brute_force(spark):
    rows = made_up_texts(2, 60) + [(800, "For " * 9), (801, "a b c d e f g h i " * 3 + "z"), (802, "#a $b\nq\nq\n \n \nq|")]
    got = {r.doc_id: r for r in statistics(documents(spark, rows)).collect()}
    for i, text in rows:
        w = [x.decode() for x in (text or "").encode().split()]
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum((text or "").count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered)), i


def quality_sample(spark):
    """Ordinary and symbol-ridden texts (made up) with labels for most."""
    rng = random.Random(9)
    plain = lambda: " ".join(rng.choice(["the", "of", "and", "mill", "river", "stone,"]) + rng.choice("abcdefgh")
                             for _ in range(60))
    rows = [(i, plain() if i % 4 else " ".join(w + "$#" for w in plain().split())) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)] + [(398, None, None)],
                                   "doc_id long, quality int, toxic int")
    return documents(spark, rows + ODD), labels


def test_learned_rules_and_perplexity_separate_held_out_texts(spark):
    docs, labels = quality_sample(spark)
    for method in (quality_rules, quality_by_perplexity):
        got = {r.doc_id: r.kept for r in method(docs, labels).collect()}
        right = [got[i] == (i % 4 > 0) for i in range(300, 400)]
        assert sum(right) >= 97 and got[900] is False and got[902] is False
        assert method(docs, labels.limit(0)).where("kept").count() >= 400
        assert method(docs.limit(0), labels).count() == 0


def test_texts_with_a_few_toxic_words_are_rejected(spark):
    """Texts and toxic words are made up; ordinary words are spelled alike, so only the toxic labels tell them apart."""
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeiklmnorst") for _ in range(5)) for _ in range(300)]

    def text(toxic):
        return " ".join(rng.choice(["grumf", "snolk"] if toxic and k % 40 == 7 else plain) for k in range(160))

    rows = [(i, text(i % 4 == 0)) for i in range(800)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality_by_perplexity(documents(spark, rows), labels).collect()}
    assert sum(got[i] for i in range(600, 800, 4)) <= 3
    assert sum(not got[i] for i in range(600, 800) if i % 4) <= 3


@pytest.mark.skipif(not TOKENIZERS, reason="needs the public vocabulary files")
def test_token_counts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(5)
    signs = "ab  c'sét\n\t\r\x0b\x1c\x85\xa0 12½日本'll#%!!!😀<|endoftext|>_"
    rows = [(i, "".join(rng.choices(signs, k=rng.randint(0, 60)))) for i in range(400)]
    rows += [*ODD, (1000, "a" * 3000), (1001, "<|endoftext|>x<|endoftext|>"), (1002, " " * 900 + "x")]
    for r, (i, text) in zip(sorted(token_counts(documents(spark, rows), path).collect()), sorted(rows)):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(r) == (i, len((text or "").encode()), n, n > 512)
