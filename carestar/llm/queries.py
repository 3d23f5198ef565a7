"""Corpus jobs over a folder of tables: documents, pages and embeddings.

Each takes the session and the folder and returns one table. File locations of public
vocabularies come from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import byte_bpe, collocations, embedding_dedup, jaccard_join, language_id, packing, quality_rules, repeated_text, sharding, token_files, url_filter, warc
from carestar.llm.ranking import gapless_rank
from carestar.llm.storage import shared_folder

SHARDS = 40

PATH_RULES = (
    url_filter.PathRule("allow", "org", "/"),
    url_filter.PathRule("block", "example.org", "/es/"),
    url_filter.PathRule("block", "example.org", "/en/1"),
    url_filter.PathRule("allow", "com", "/fr/"),
    url_filter.PathRule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"), "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added.

    The shard depends on the document's id and the number of shards alone. A NULL text
    counts as empty; rows with equal ids share a shard.
    """
    tree = sharding.even_tree(SHARDS)
    documents = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.tree_shard(["doc_id"], tree).alias("shard"),
        sharding.tree_shard(["doc_id"], sharding.with_new_shard(tree)).alias("grown_shard"),
    )
    counted = documents.select("doc_id", sharding.tree_shard(["doc_id"], tree).alias("shard"))
    numbered = gapless_rank(placed, counted, "shard", ["doc_id", "size", "text_crc32"], ["doc_id"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and describe each record."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write_archives(_table(spark, folder, "pages"), shared_folder(spark, "warc"), date)
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL: by the longest path rule, else by the list of junk hosts."""
    pages = _table(spark, folder, "pages").select("page_id", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"))
    hosts = pages.select("host", url_filter.listed_host(F.col("host")).alias("junk"))
    judged = url_filter.with_membership(pages, "host", url_filter.cascade(hosts, "host", "junk"), "listed")
    host, path = F.col("host"), F.col("path")
    verdict = url_filter.longest_rule(PATH_RULES, host, path, lambda r: r.verdict)
    return judged.select(
        "page_id",
        "host",
        "path",
        url_filter.longest_rule(PATH_RULES, host, path, lambda r: r.host + r.path).alias("rule"),
        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them, as digests."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), "doc_id")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to block-compressed files and describe what they hold."""
    files = token_files.write_token_files(
        _table(spark, folder, "documents"), shared_folder(spark, "tokens"), _vocabulary("word_bpe_49k.json"), end_id=2
    )
    return token_files.token_file_digests(files)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur twice or more."""
    return repeated_text.repeat_digests(_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    found = collocations.top_collocations(collocations.collocations(_table(spark, folder, "documents")))
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    samples = language_id.learn_languages(documents.where(~held_out))
    judged = language_id.identify_languages(documents, samples)
    return judged.select("doc_id", held_out.alias("held_out"), F.col("guess").alias("lang_pred"), F.col("margin").alias("score"), "accepted")
