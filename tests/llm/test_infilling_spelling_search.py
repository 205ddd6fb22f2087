"""Infilling, spelling variants and vector search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stratum.llm import infilling, spelling, vector_search

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "a<S>b"), (905, "w " * 30_000), (906, "é😀x" * 9), (907, "q" * 5000)]


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n long")


def test_infilling_equals_a_plain_cut_and_restores_the_text(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("abcXYZ  \n.,9é😀<S>P", k=rng.randint(0, 700)))) for i in range(300)] + ODD
    made = infilling.infilling_examples(documents(spark, [*rows, rows[0]]))
    got = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) + 1 and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = dict(rows)
    for r in got:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        before, middle, after = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}")
        else:
            want = ("psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want and (r.n, r.back) == (len(units), text)
    assert infilling.infilling_examples(documents(spark, rows).limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcé", k=rng.choice([7, 7, 8, 9, 12, 15, 33, 80]))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa"]

    def word():
        w = stems[min(rng.randrange(62), rng.randrange(62), rng.randrange(62))]
        if rng.random() < 0.3:
            i = rng.randrange(len(w) + 1)
            w = w[:i] + rng.choice(["", "a", "b"]) + w[i + rng.randint(0, 1):]
        return w.upper() if rng.random() < 0.1 else w

    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 90)))) for i in range(120)] + ODD + [(908, "q" * 5000 + " É" + "q" * 4999)]
    count = Counter()
    for i, text in rows + [rows[3]]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{w}".encode())
            count[w if h % 31 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    count = {w: n for w, n in count.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in count if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in count}
    form = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if count[v] >= 10 * count[w]}
    got = {r.word: r for r in spelling.spelling_variants(
        spelling.words_with_dropped_letters(documents(spark, rows + [rows[3]]))).collect()}
    assert set(got) == set(count) and len(form) > 20 and sum(map(len, near.values())) > 300
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form.get(w), root, count[w], len(near[w]), count.get(form.get(w))), w
    assert spelling.spelling_variants(spelling.words_with_dropped_letters(documents(spark, rows).limit(0))).count() == 0


def test_vector_search_finds_what_brute_force_finds(spark):
    """Clustered and scattered vectors with equal ones, and rows that take no part."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24))
    vectors[:1500] = vectors[:10].repeat(150, axis=0) + rng.normal(size=(1500, 24)) * 0.3
    vectors[700:800] = vectors[700]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [1.0] * 23 + [None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], []]
    frame = spark.createDataFrame(rows + [(100 * (50 + i), v, 2) for i, v in enumerate(odd)] + [(None, [1.0] * 24, 3), rows[0]],
                                  "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in vector_search.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 50))
    hits = 0
    for q, found in got.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        assert [r for r, *_ in found] == list(range(1, 11))
        assert all(abs(score - far[i]) < 1e-12 for _, i, score in found)
        assert [i for _, i, _ in found] == sorted((i for _, i, _ in found), key=lambda i: (far[i], i))
        hits += len({i for _, i, _ in found} & set(best))
    assert hits >= 0.95 * 10 * len(got)
    assert [r.vec_id for r in vector_search.nearest(frame, F.col("vec_id") == 750).orderBy("rank").collect()] == list(range(700, 710))
    few = frame.where("vec_id < 4")
    assert vector_search.nearest(few, F.col("vec_id") == 1).count() == 3
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0
