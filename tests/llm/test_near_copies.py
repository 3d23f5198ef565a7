"""Near copies, repeated passages and near vectors against brute force on made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from carestar.llm import repeated_text
from carestar.operators.components import connected_components
from carestar.llm.embedding_dedup import near_vectors
from carestar.llm.jaccard_join import COUNTERS, front_pairs, metric_links, near_duplicates, one_of_each, shingle_set
from carestar.llm.repeated_text import repeat_digests, repeated_starts, without_repeats
from carestar.llm.suffix_sort import suffix_array

WORDS = [f"w{i}" for i in range(2000)]


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts of many lengths with slightly changed copies, and odd ones."""
    draw = random.Random(seed)
    texts = [None, "", "  \n ", "one", "One", "two words", "same text here now", "same text here now"]
    for size in (4, 9, 21, 60, 300):
        for _ in range(3):
            words = [draw.choice(WORDS) for _ in range(size)]
            for _ in range(6):
                texts.append(" ".join(words))
                words = list(words)
                words[draw.randrange(size)] = draw.choice(WORDS)
    return texts


def components(n: int, links) -> list[int]:
    least = list(range(n))
    for _ in range(n):
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least
    return least


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_finds_every_link(spark, width, percent):
    texts = made_up_texts(width)
    sets = [shingles(t, width) for t in texts]
    linked = [
        (i, j) for i in range(len(texts)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    commonness = np.random.default_rng(width).integers(0, 9, COUNTERS).astype(np.uint8)
    fronts = [set(front_pairs(shingle_set(t, width), percent, commonness).tolist()) if s else set() for t, s in zip(texts, sets, strict=True)]
    assert all(fronts[i] & fronts[j] for i, j in linked)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _set string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows, width, percent).collect()}
    expected = components(len(texts), linked)
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in one_of_each(rows, width, percent).collect()}
    assert kept == set(expected)


def test_one_copy_stays_where_keys_repeat_or_are_missing(spark):
    draw = random.Random(9)
    a, b, c, d = (" ".join(draw.choices(WORDS, k=120)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c + " more"), (3, d), (None, c), (4, ""), (5, None)]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.near_copies(spark, table, "")
    expected = Counter([(1, a), (None, b), (2, c), (3, d), (4, ""), (5, None)])
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == expected
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.repeated_passages(spark, kept, "").collect()) == expected


def test_regions_connect_what_is_linked():
    base = random.Random(5).sample(range(10**6), 200)
    sets = [np.array(sorted({*base[i // 3 :], *range(i // 3)}), np.uint64) for i in range(300)]
    pairs = metric_links(sets, 95)
    assert set(components(300, pairs)) == {0}
    assert metric_links([np.array([i], np.uint64) for i in range(100)], 80) == []


def test_components_of_a_long_chain_and_empty_links(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 200), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}
    assert connected_components(chain.where("a < 0")).count() == 0


def test_suffixes_are_in_order_with_and_without_disk():
    draw = np.random.default_rng(1)
    for turn in range(200):
        text = np.append(draw.integers(1, draw.integers(2, 6), draw.integers(1, 90)), 0).astype(np.int16)
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text, 1000, in_memory=4 if turn % 2 else 1 << 20).tolist() == expected


def test_repeated_strings_are_removed_exactly(spark):
    draw = random.Random(2)
    passage, run = " ".join(draw.choices(WORDS, k=40)), "ab" * 300
    texts = [" ".join(draw.choices(WORDS, k=60)) for _ in range(6)]
    texts += [texts[0] + passage + "é" * 120, "ü" * 7 + passage, passage[5:], run, None, "", "short", "short", texts[3], passage[:101], passage[-150:] + passage[:99]]
    length, bodies = 100, [(t or "").encode() for t in texts]
    times: dict[bytes, int] = {}
    for body in bodies:
        for i in range(len(body) - length + 1):
            times[body[i : i + length]] = times.get(body[i : i + length], 0) + 1
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, _copies int")
    found = {r.doc_id: r for r in repeat_digests(rows, length).collect()}
    for i, body in enumerate(bodies):
        gone = bytearray(len(body))
        for j in range(len(body) - length + 1):
            if times[body[j : j + length]] > 1:
                gone[j : j + length] = b"\1" * length
        left = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        spans = sum(g and not gone[j - 1] if j else g for j, g in enumerate(gone))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(body), sum(gone), spans)
        assert found[i].kept_sha256 == hashlib.sha256(left).hexdigest()
    cut = {r.doc_id: r.text for r in without_repeats(rows, length).collect()}
    assert cut[10] is None and cut[12] == "short" and cut[3] == "" and cut[1] == texts[1]


def test_repeated_passages_of_short_words_are_cut(spark):
    draw = random.Random(8)
    passage, short = " ".join(draw.choices("abcdefgh", k=51)), " ".join(draw.choices("abcdefgh", k=40))
    own = [" ".join(draw.choices(WORDS, k=30)) for _ in range(6)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}", f"{own[4]}\n{short}\n", f"{short}\n{own[5]}", None]
    rows = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    cut = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, rows, "").collect()}
    assert passage[:20] not in cut[0] + cut[1] and passage[-20:] not in cut[0] + cut[1]
    assert all(text[6:-6] in cut[i // 2] for i, text in enumerate(own[:4]))  # neighbours may share a letter
    assert [cut[i] for i in (2, 3, 4)] == texts[2:]


@pytest.mark.parametrize("size", [20, 60])
def test_a_passage_in_very_many_texts_overfills_no_shard(spark, monkeypatch, tmp_path, size):
    draw = random.Random(size)
    passage = " ".join(draw.choices(WORDS, k=size))  # shorter and longer than the wanted length
    texts = [" ".join([*draw.choices(WORDS, k=30), passage, *draw.choices(WORDS, k=30)]) for _ in range(150)]
    length, most = 200, 8_000

    def watched(held, sizes, length):
        with open(tmp_path / f"{os.getpid()}", "a") as sizes_seen:
            print(sum(map(len, held)), file=sizes_seen)
        return repeated_starts(held, sizes, length)

    monkeypatch.setattr(repeated_text, "repeated_starts", watched)
    rows = spark.createDataFrame([(i, t, hash(t), i, i) for i, t in enumerate(texts)], "doc_id long, _body string, _text long, _row long, _kept long")
    found = {r._text: r._runs for r in repeated_text.repeated_runs(rows.drop("_kept"), rows.select("_text", "_kept"), length, most).collect()}
    assert all(int(n) <= 4 * most for seen in tmp_path.iterdir() for n in seen.read_text().split())
    bodies = [t.encode() for t in texts]
    times = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    for text, body in zip(texts, bodies, strict=True):
        starts = {i for r in found.get(hash(text), ()) for i in range(r._first, r._last + 1)}
        assert starts == {i for i in range(len(body) - length + 1) if times[body[i : i + length]] > 1}


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centre = draw.normal(size=(3, 16))
    vectors = [(centre[i % 3] + draw.normal(size=16) * 0.09).tolist() for i in range(400)] + draw.normal(size=(100, 16)).tolist()
    rows = [(i, v, i % 2 if i % 50 else None, 0) for i, v in enumerate(vectors)]
    rows += [(500, vectors[1], 1, 0), (501, None, 1, 0), (502, [0.0] * 16, 1, 0), (503, [float("nan")] * 16, 1, 0), (504, [None, 1.0], 1, 0), (505, [3.0, 4.0], 1, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, _key int")
    usable = [(i, np.array(v) / np.linalg.norm(v), lab) for i, v, lab, _ in rows if lab is not None and i not in (501, 502, 503, 504)]
    linked = {(a, b) for a, x, k in usable for b, y, m in usable if a != b and k == m and len(x) == len(y) and x @ y >= 0.98}
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.99 * len(linked)
    assert all(found[i].n_links <= sum(a == i for a, _ in linked) for i in found)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert near_vectors(table.where("vec_id < 0")).count() == 0


def test_own_columns_keep_their_names_and_values(spark):
    text = " ".join(f"word{i}" for i in range(80))
    names = ["_row", "_group", "_copies", "_runs", "_text", "_body", "_key", "_kept", "c0"]
    rows = spark.createDataFrame([(i, t, *range(i, i + len(names))) for i, t in enumerate([text, text, "other words", None])], ["doc_id", "text", *names])
    expected = {r.doc_id: tuple(r)[2:] for r in rows.collect()}
    kept = one_of_each(rows)
    assert kept.columns == rows.columns and {r.doc_id: tuple(r)[2:] for r in kept.collect()} == {k: v for k, v in expected.items() if k != 1}
    cut = without_repeats(rows)
    assert cut.columns == rows.columns and {r.doc_id: tuple(r)[2:] for r in cut.collect()} == expected
