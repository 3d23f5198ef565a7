"""Tokenization, packing, archives, filters, shards and quality rules on made-up rows."""

import base64
import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestar.llm import byte_bpe, packing, quality_rules, sharding, token_files, url_filter, warc
from carestar.llm.cutting_stock import fill_bins
from carestar.llm.storage import shared_folder
from carestar.llm.vocabularies import library_encoder

# Made-up texts with odd white space, scripts, control characters and long runs.
ODD = [None, "", " ", "a" * 3000, "ab" * 700 + "=" * 400, "  \n\n a\t b \r\n", "<|endoftext|> don't we'll 123", "x\x1cy\x85z\x01 \x01",
       "Σας ΣΑΣ. İstanbul ﬁ é a ́b", "word*** word, word.) (x)", "日本語😀" * 90, "\n\n\nfoo  bar   "]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    return ODD + ["".join(draw.choice("ab \n\t'sé1.,* ") for _ in range(50)) for _ in range(150)]


@pytest.fixture
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, start string")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_byte_bpe_equals_the_library_and_decodes_back(documents, texts):
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r.token_ids for r in byte_bpe.encode_texts(documents, path).collect()}
    coder = byte_bpe.ByteBpe(ranks)
    for i, text in enumerate(texts):
        assert found[i] == library.encode_ordinary(text or "")
        assert coder.decode(found[i]) == (text or "").encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(texts, name):
    found = [np.frombuffer(ids, "<u4").tolist() for ids in library_encoder(vocabulary(name)).encode_all(t or "" for t in texts)]
    assert found == library_ids(name, texts)


def test_token_files_give_all_ids_back_in_key_order(spark, documents, texts):
    files = token_files.write_token_files(documents, shared_folder(spark, "test-ids"), vocabulary("word_bpe_49k.json"), end_id=2)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_digests(files).collect()}
    start = 0
    for i, ids in enumerate(library_ids("word_bpe_49k.json", texts)):
        data = np.array([*ids, 2], "<u4").tobytes()
        assert found[i] == (start, len(ids) + 1, zlib.crc32(data))
        start += len(ids) + 1


def test_packing_places_every_id_once(documents, texts):
    rows = packing.pack_documents(documents, vocabulary("byte_bpe_50k.json"), end_id=1, capacity=64).collect()
    ids = [[*own, 1] for own in library_ids("byte_bpe_50k.json", texts)]
    covered, sequences = [0] * len(texts), {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == covered[row.doc_id]
        covered[row.doc_id] += row.length
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == row.ids_crc32
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert covered == [len(own) for own in ids]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(documents.where("doc_id < 0"), vocabulary("byte_bpe_50k.json")).count() == 0


def test_bins_hold_all_items_close_to_the_bound():
    draw = np.random.default_rng(0)
    sizes = np.clip(draw.lognormal(3, 1, 20_000).astype(int), 1, 128)
    demand = {int(s): int(n) for s, n in zip(*np.unique(sizes, return_counts=True), strict=True)}
    bins, held = fill_bins(demand, 128), {}
    for times, pattern in bins:
        assert sum(size * n for size, n in pattern.items()) <= 128
        for size, n in pattern.items():
            held[size] = held.get(size, 0) + times * n
    assert held == demand
    assert sum(times for times, _ in bins) <= 1.01 * sizes.sum() / 128 + 1


def test_archives_share_equal_payloads_and_find_damage(spark):
    long = "x" * 1200
    rows = [(1, "http://a/\r\nb", long), (5, "http://b", long), (2, None, "short"), (3, "http://c", "short"), (4, "http://d", None), (None, "http://e", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, shared_folder(spark, "test-warc"), "2024-01-01T00:00:00Z")).collect()
    kinds = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found}
    assert kinds == {1: (1200, "revisit", 5), 5: (1200, "response", None), 2: (5, "response", None), 3: (5, "response", None), 4: (0, "response", None), None: (1200, "revisit", 5)}
    record = warc.format_record(1, "http://a", b"payload", None, False, "2024-01-01T00:00:00Z")
    for damaged in (record.replace(b"payload", b"paXload"), record[:-5] + b"\r\n\r\n"):
        packed = zlib.compressobj(wbits=31)
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(packed.compress(damaged) + packed.flush())))


def test_filters_answer_exactly_for_every_key(spark):
    keys = spark.range(5000).select(F.concat(F.lit("h"), F.col("id")).alias("host"), (F.col("id") % 7 == 0).alias("junk"), F.lit(1).alias("_h1x"))
    filters = url_filter.cascade(keys, "host", "junk")
    assert url_filter.with_membership(keys, "host", filters, "listed").where("listed <> junk").count() == 0
    none = url_filter.cascade(keys.where("not junk"), "host", "junk")
    assert url_filter.with_membership(keys, "host", none, "listed").where("listed").count() == 0


def test_junk_hosts_of_every_category_are_listed(spark):
    junk = ["m.casino-win.example.com", "www.cheap-pills.example.com", "free-bets.example.com", "blog.adult-x.example.net", "ads-track.example.com",
            "spam-farm.example.com", "stats.doubleclick.net:80", "malwarehost.example.org"]
    good = ["threads.example.com", "alphabets.example.org", "essex.example.net", "notdoubleclick.net", "heads-up.example.com", ""]
    table = spark.createDataFrame([(h,) for h in junk + good], "host string")
    assert {r.host for r in table.where(url_filter.listed_host(F.col("host"))).collect()} == set(junk)


def test_longest_path_rule_wins(spark):
    rules = (url_filter.PathRule("allow", "org", "/"), url_filter.PathRule("block", "x.org", "/a"))
    rows = [("http://X.org/ab?q", "x.org/a"), ("http://w.x.org/b", "org/"), ("http://xx.org/a", "org/"), ("http://x.org", None), ("x.org/a", None), (None, None)]
    table = spark.createDataFrame(rows, "url string, rule string")
    host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    assert [r.found for r in table.select(url_filter.longest_rule(rules, host, path, lambda r: r.host + r.path).alias("found")).collect()] == [r for _, r in rows]


def test_shards_follow_weights_and_only_move_to_a_new_one(spark):
    tree = (sharding.Group(0, (sharding.Group(0, (sharding.Shard(0, 3.0), sharding.Shard(1))),)), sharding.Group(1, (sharding.Group(1, (sharding.Shard(2, 4.0),)),)))
    placed = spark.range(40_000).select(sharding.tree_shard(["id"], tree).alias("a"), sharding.tree_shard(["id"], sharding.with_new_shard(tree)).alias("b"))
    shares = {r.a: r["count"] / 40_000 for r in placed.groupBy("a").count().collect()}
    assert all(abs(shares[s] - share) < 0.02 for s, share in ((0, 3 / 8), (1, 1 / 8), (2, 4 / 8)))
    assert [r.b for r in placed.where("a <> b").select("b").distinct().collect()] == [3]


def test_rule_order_never_changes_the_verdict(spark):
    good = " ".join(f"word{chr(97 + i % 26)}x{chr(97 + i // 26)}" for i in range(120))
    texts = [good, "junk " * 50, "### " * 40, "", None, good + "\n" + good]
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        assert [r.doc_id for r in quality_rules.keep_good(rows, rules).collect()] == [0]
    report = {r.doc_id: r for r in quality_rules.quality_report(rows, "doc_id").collect()}
    assert report[5].n_repeat_words == 240 and report[5].n_dup_lines == 1 and report[5].base_failed and not report[5].kept
    assert report[0].kept and report[4].n_words == 0


def test_one_short_repeated_line_rejects_no_document():
    words = [f"word{chr(97 + i % 26)}x{chr(97 + i // 26)}" for i in range(120)]
    title, menu = "a short title line", "\n".join(["home news contact"] * 12)
    rule = next(r for r in quality_rules.RULES if r.name == "repeated_lines")
    assert not rule.rejects(quality_rules.Document("\n".join([title, " ".join(words), title])))
    assert rule.rejects(quality_rules.Document(menu + "\n" + " ".join(words[:30])))
