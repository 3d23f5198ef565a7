"""Phrase mining against a plain count of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from carestar.llm import collocations, counting_filter


def plain_collocations(rows, longest, least):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            longer = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(frequent[q] >= a for q in longer):
                continue
            score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found[lang, " ".join(p)] = (a, f[p[:k]], f[p[k:]], sizes[lang], score)
    return found


def test_filter_gives_back_all_keys_and_counts():
    rng = np.random.default_rng(1)
    for bits in (1, 2, 7, 33, 64):
        keys = np.append(rng.integers(0, 1 << min(bits, 63), 5000, dtype=np.uint64), np.array([0, 1, (1 << bits) - 1], np.uint64))
        assert (counting_filter.restore(counting_filter.permute(keys, bits), bits) == keys).all()
        for size in (0, 1, 2, 3, 1000, len(keys)):
            permuted, _ = counting_filter.count_sorted(counting_filter.permute(keys[:size], bits))
            counts = rng.integers(1, 600, len(permuted))
            back = counting_filter.decode(counting_filter.encode(permuted, counts, bits))
            assert (back[0] == permuted).all() and (back[1] == counts).all()


def test_merged_filters_add_up():
    many = np.random.default_rng(2).integers(0, 50, (4, 1000)).astype(np.uint64)
    parts = [counting_filter.encode(*counting_filter.count_sorted(counting_filter.permute(p, 6)), 6) for p in many]
    keys, counts = counting_filter.merge(parts)
    assert dict(zip(counting_filter.restore(keys, 6).tolist(), counts.tolist())) == Counter(many.ravel().tolist())


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 300)
    monkeypatch.setattr(collocations, "RANGE_WORDS", 500)
    rng = random.Random(3)
    words = ["Red", "red", "fox", "the", "é", "of", "x", " ", "a b", "long" * 50]
    rows = [
        (rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60))))
        for _ in range(150)
    ]
    rows += [("en", "New york city hall opened") for _ in range(12)] + [("en", None), (None, ""), ("de", "a a a a a a a a"), ("en", "x " * 3000)]
    texts = spark.createDataFrame([(*r, 1, "kept") for r in rows], "lang string, text string, id long, words string").repartition(5)
    found = collocations.collocations(texts, least=6)
    got = {(r["group"], r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found.collect()}
    assert got == plain_collocations(rows, 5, 6)
    assert ("en", "new york city hall opened") in got and ("en", "new york") not in got


def test_ranks_break_ties_by_count_and_phrase(spark):
    rows = [("en", "b", 5, 1), ("en", "a", 5, 1), ("en", "c", 6, 1), ("en", "d", 1, 9), ("fr", "a", 1, 1)]
    top = collocations.top_collocations(spark.createDataFrame(rows, "group string, phrase string, a long, score long"), 3)
    assert sorted((r["group"], r["rank"], r.phrase) for r in top.collect()) == [("en", 1, "d"), ("en", 2, "c"), ("en", 3, "a"), ("fr", 1, "a")]


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 9 * 10**17, 3 * 10**12 + 1, 10**13 + 9
    row = spark.createDataFrame([(a, n, [left], [right])], "a long, n long, starts array<long>, ends array<long>")
    assert row.select(collocations._weakest_cut(2).alias("c")).first()["c"]["score"] == 1000 * a * n // (left * right)


def test_no_phrases(spark):
    for rows in ([], [("en", None)], [("en", "one two three")]):
        assert collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
