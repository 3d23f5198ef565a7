"""Corpus queries on made-up tables, against the same rules in plain Python, and on empty tables."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from carestar.llm import queries, warc
from carestar.llm.storage import open_output, shared_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(8)
    pieces = ["a", "word", "Wörter", "#*", "<b>", "日本", "x\x1cy", "1", "\n", "\n", " ", "\t", "\r", "\x0b", "\x85"]
    drawn = ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randrange(120))) for _ in range(80)]
    phrase = "one two three four five six seven eight nine"
    return [*drawn, None, "", " \n ", phrase, f"{phrase}\n{phrase}", "la " * 60, "same line\n" * 9, "long " * 60_000, drawn[0], drawn[0]]


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    path = shared_folder(spark, "test-corpus")
    rows = [(i // 2 if i > 80 else i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]  # some ids repeat
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    return path


def measured(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        repeats += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(repeated), failed


def test_quality_measures(spark, folder, texts):
    found = queries.document_quality(spark, folder).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(measured(t or "") for t in texts)
    assert not any(r.kept and r.base_failed for r in found)


def test_shards_hold_every_row_once(spark, folder, texts):
    found = queries.document_shards(spark, folder).collect()
    own = Counter((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts)
    assert Counter((r["size"], r.text_crc32) for r in found) == own
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(r.grown_shard in (r.shard, queries.SHARDS) for r in found)


def test_url_rules(spark):
    draw, path = random.Random(9), shared_folder(spark, "test-urls")
    hosts = ["example.org", "www.Example.org", "org", "xorg", "a.com", "com", "com.net", "example.org.", ""]
    ends = ["", "/", "/es/", "/en/1", "/en/12?x", "/en/2", "/fr/a", "/de/", "/DE/", "?/de/", "#/fr/"]
    urls = [None, "no scheme/de/", *(f"http://{draw.choice(hosts)}{draw.choice(ends)}" for _ in range(300))]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    for r in queries.page_url_verdicts(spark, path).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        assert (r.host, r.path) == (host.lower(), re.match(r"[^?#]*", rest[len(host) :])[0])
        fitting = [x for x in queries.PATH_RULES if f".{r.host}".endswith(f".{x.host}") and r.path.startswith(x.path)]
        best = max(fitting, key=lambda x: len(x.host + x.path), default=None)
        assert r.rule == (best and best.host + best.path)
        assert best is None or r.verdict == best.verdict


def record(kind: str, record_id: str, block: bytes, **more: str) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "Content-Length": str(len(block))} | {k.replace("_", "-"): v for k, v in more.items()}
    return gzip.compress(b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_writers(spark):
    """Made-up records as crawlers write them: other types, ids and digests, and no digests at all."""
    page, http = b"<p>caf\xe9</p>", "application/http; msgtype=response"
    message = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n" + page
    sha1, sha256 = hashlib.sha1(page), hashlib.sha256(message)
    file = f"{shared_folder(spark, 'test-foreign')}/a.warc.gz"
    with open_output(file) as out:
        out.write(record("warcinfo", "<urn:uuid:1>", b"software: made up\r\n", Content_Type="application/warc-fields"))
        out.write(record("request", "<urn:uuid:2>", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"))
        out.write(record("response", "<urn:uuid:3>", message, Content_Type=http, WARC_Target_URI="http://a/"))
        out.write(record("response", "<urn:uuid:4>", message, Content_Type=http, WARC_Payload_Digest=f"sha1:{sha1.hexdigest().upper()}", WARC_Block_Digest=f"sha256:{sha256.hexdigest()}"))
        out.write(record("resource", "<urn:uuid:5>", page, Content_Type="text/html", WARC_Payload_Digest=f"sha1:{base64.b32encode(sha1.digest()).decode()}"))
        out.write(record("revisit", "<urn:uuid:6>", b"", WARC_Refers_To="<urn:uuid:3>"))
    found = {r.record_id: r for r in warc.read_archives(spark.createDataFrame([(file, 6)], "file string, records long")).collect()}
    assert sorted(found) == [f"<urn:uuid:{i}>" for i in (3, 4, 5, 6)]
    for i in (3, 4, 5):
        r = found[f"<urn:uuid:{i}>"]
        assert (r.payload, r.payload_bytes, r.payload_digest, r.page_id) == (page, len(page), sha1.hexdigest(), None)
    last = found["<urn:uuid:6>"]
    assert (last.payload, last.payload_bytes, last.payload_digest, last.refers_to_id) == (None, None, None, "<urn:uuid:3>")
    with open_output(file) as out:
        out.write(record("response", "<urn:uuid:7>", message, Content_Type=http, WARC_Payload_Digest=f"md5:{hashlib.md5(b'other').hexdigest()}"))
    with pytest.raises(Exception, match="payload's digest differs"):
        warc.read_archives(spark.createDataFrame([(file, 1)], "file string, records long")).collect()


@pytest.fixture(scope="module")
def empty_folder(spark) -> str:
    path = shared_folder(spark, "test-empty")
    tables = {"documents": DOCUMENTS, "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", [
    queries.document_quality, queries.document_shards, queries.vector_duplicates, queries.page_archives, queries.page_url_verdicts,
    queries.repeated_passages, queries.packed_documents, queries.document_encodings, queries.document_token_files,
    queries.document_duplicates, corpus_pipeline.run,
], ids=lambda query: f"{query.__module__}.{query.__name__}")
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
