"""Spelling groups against a comparison of all pairs. All words are made up for the tests."""

import random

from carestar.llm.spelling_variants import near_words, spelling_variants, word_counts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def made_up_words():
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 7))) for _ in range(150)}
    for word in list(words)[:60]:
        at = rng.randrange(len(word))
        words.add(word[:at] + rng.choice(["", "ö", word[at] * 2]) + word[at + 1 :])
    return {w: rng.choice([3, 4, 6, 8, 16, 50]) for w in words if len(w) >= 5} | {"lonely": 9, "w" * 3000: 5, "w" * 3001: 3}


def test_forms_match_a_comparison_of_all_pairs(spark):
    counts = made_up_words()
    short = [w for w in counts if len(w) < 100]
    near = {w: [o for o in short if abs(len(o) - len(w)) < 2 and edits(w, o) == 1] for w in short} | {"w" * 3000: ["w" * 3001], "w" * 3001: ["w" * 3000]}

    def form(word):
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        return best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form(word)) if form(word) else word

    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words).collect()}
    assert got == {w: (form(w), root(w), n, len(near[w]), counts.get(form(w))) for w, n in counts.items()}
    assert any(form(form(w) or w) for w in counts if form(w))


def test_each_pair_comes_once(spark):
    words = spark.createDataFrame([("aaaaa", 3), ("aaaaaa", 4), ("aaaab", 5)], "word string, n long")
    assert sorted(tuple(sorted((r.word, r.other))) for r in near_words(words).collect()) == [("aaaaa", "aaaaaa"), ("aaaaa", "aaaab")]


def test_words_are_counted_over_whole_texts(spark):
    rows = [("Garden GARDEN garden1gardens",), ("Éclair éclair éclair x",), (None,), ("",), ("tiny " * 9,), ("gardens " * 30_000,)]
    texts = spark.createDataFrame(rows, "text string").selectExpr("text", "1 as word", "2 as n")
    assert {r.word: r.n for r in word_counts(texts).collect()} == {"garden": 3, "gardens": 30_001}


def test_no_words(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], "text string"))).count() == 0


def test_word_tables_are_never_broadcast(spark):
    words = spark.createDataFrame([("hospital", 9), ("hospitl", 3), ("hospitul", 1)], "word string, n long")
    for found in (near_words(words), spelling_variants(words)):
        found.collect()
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
