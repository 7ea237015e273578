"""Collocations, hard negatives and text quality against plain Python versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattspark.llm.collocations import collocations, frequent_phrases
from wattspark.llm.hard_negatives import best_within, hard_negatives, summaries
from wattspark.llm.quality import fit_quality, isotonic, with_quality, with_statistics

LOWER = {c: c + 32 for c in range(65, 91)}


def phrase_counts(rows, longest=5):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(found[i : i + k]) for i in range(len(found) - k + 1))
    return counts, words


def plain_collocations(rows, least, absorbed, most):
    counts, words = phrase_counts(rows)
    out = []
    for lang, count in counts.items():
        frequent, longer, best = {p: a for p, a in count.items() if a >= least}, Counter(), []
        for phrase, a in frequent.items():
            parts = phrase.split(" ")
            for n in range(2, len(parts)):
                for i in range(len(parts) - n + 1):
                    inner = " ".join(parts[i : i + n])
                    longer[inner] = max(longer[inner], a)
        for phrase, a in frequent.items():
            parts = phrase.split(" ")
            if len(parts) > 1 and (not longer[phrase] or 100 * longer[phrase] < absorbed * a):
                cuts = [(count[" ".join(parts[:k])], count[" ".join(parts[k:])]) for k in range(1, len(parts))]
                score, k = min((1000 * a * words[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
                best.append((-score, -a, phrase.encode(), (phrase, a, *cuts[k], words[lang], score)))
        out += [(lang, rank, *row) for rank, (*_, row) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


def chatter(seed, words):
    """Made-up text of few words with marks, odd spaces and phrases that recur."""
    draw = random.Random(seed)
    return "".join(draw.choice(["a", "B", "é", "dd", "the cat sat on the mat", "x-y", "漢字"]) + draw.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", "!? "]) for _ in range(words))


@pytest.mark.parametrize("absorbed,most", [(100, 2000), (60, 7)])
def test_collocations(spark, absorbed, most):
    rows = [(random.Random(k).choice(["en", "de", None]), chatter(k % 40, 60)) for k in range(120)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("de", "a " * 20_000), (None, "lone")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, rank int, phrase string").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, least=6, absorbed=absorbed, most=most).collect())
    assert got == plain_collocations(rows, 6, absorbed, most) and len(got) > 10
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_are_counted_once_whatever_the_chunks(spark):
    rows = [("en", " ".join(f"w{random.Random(k).randrange(30)}" for k in range(seed, seed + 900))) for seed in (0, 300, 300, 600)]
    found, totals = frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), longest=3, least=1)
    assert {r.phrase: r.f for r in found.collect()} == dict(phrase_counts(rows, 3)[0]["en"])
    assert [tuple(r) for r in totals.collect()] == [("en", 3600)]
    with pytest.raises(ValueError):
        frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), longest=6)


def test_score_of_large_counts_is_exact(spark):
    """The score's products may exceed 64 bits."""
    row = spark.range(1).selectExpr("(cast(99999999999 as decimal(17,0)) * cast(9999999999999 as decimal(17,0)) * 1000) div (cast(300000000000 as decimal(19,0)) * cast(700000000001 as decimal(19,0))) s").first()
    assert row.s == 1000 * 99999999999 * 9999999999999 // (300000000000 * 700000000001)


def plain_negatives(rows, every):
    rows = sorted(rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], float) * 256).astype(np.int64)
    out = []
    for i in np.flatnonzero(ids % every == 0):
        s = x @ x[i]
        order = [j for j in np.lexsort((ids, -s)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 30 * s[p] <= 100 * s[j] <= 90 * s[p]][:10]
            out += [(ids[i], ids[p], k, ids[j], s[p], s[j]) for k, j in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def test_hard_negatives(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 24))
    rows = [(k, (centres[k % 6] + draw.normal(size=24)).round(1).tolist(), int(draw.integers(4))) for k in range(700)]
    rows += [(700 + k, rows[k % 3][1], rows[k % 3][2]) for k in range(300)]  # large groups of ties
    rows += [(2000, [1.0] * 24, 9), (2010, [-9.0] * 24, 8)]  # labels of their own
    odd = [(None, [1.0] * 24, 1), (3000, None, 1), (3010, [1.0] * 24, None), (3020, [], 1), (3030, [1.0] * 23 + [None], 1), (3040, [float("nan")] * 24, 1), (3050, [float("-inf")] * 24, 1), (3060, [1e300] * 24, 1), (3070, [1.0], 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:20]], "vec_id long, embedding array<double>, label int, rank int").repartition(7)
    got = sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_negatives(rows, 10) and len(got) > 1000
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_segment_summaries_bound_scores_and_skip_far_rows():
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(30, 37)), draw.normal(size=(40, 37))
    for segments in (1, 4, 16, 99):
        (ma, da), (mb, db) = summaries(a, segments), summaries(b, segments)
        assert (np.abs(a @ b.T - ma @ mb.T) <= da @ db.T + 1e-9).all()
    x = np.repeat(draw.integers(-50, 50, (200, 4)), 8, 1)  # level segments: their means say it all
    none = np.zeros(200, np.int64)
    q = x[:1]
    _, _, rows, scores = best_within(q, none[:1], none[:1] - 1, x, none, np.arange(200), np.array([[-(1 << 62)]]), np.array([[1 << 62]]), 5, True)
    want = np.lexsort((np.arange(200), -(x @ q[0])))[:5]
    assert rows.tolist() == want.tolist() and scores.tolist() == (x @ q[0])[want].tolist()


def test_quality_of_held_out_texts(spark):
    """Made-up prose is good, made-up shouting and repetition is not."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(draw.randint(5, 15))).capitalize() for _ in range(draw.randint(2, 20)))
    bad = lambda: draw.choice([lambda: (word() + " ") * 80, lambda: prose().upper() + "!!", lambda: prose().replace(" ", " | ")])()
    rows = [(k, prose() if k % 3 else bad(), 5.0) for k in range(900)] + [(900, None, None), (901, "", None), (902, "x " * 100_000, None), (903, "漢" * 5000, None), (None, "a b", None)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)] + [(None, 1), (3, None), (5000, 1), (0, 0)], "doc_id long, quality int")
    docs = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4))
    found = {r.doc_id: r for r in with_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert sum(found[k].predicted == (k % 3 > 0) for k in range(600, 900)) >= 285
    assert found[900].score == found[901].score
    blank = fit_quality(docs, labels.limit(0))
    assert {r.score for r in with_quality(docs, blank).collect()} == {0.5} and with_quality(docs.limit(0), blank).count() == 0


def test_isotonic_curve_rises():
    x, y = isotonic(np.arange(6.0), np.array([0, 1, 0, 0.5, 0.4, 1]), np.array([1, 1, 1, 2, 2, 1.0]))
    assert np.allclose(y, [0, 2.8 / 6, 1]) and np.allclose(x, [0, 17 / 6, 5])
