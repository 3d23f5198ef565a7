"""Encode a corpus into files of token blocks in document order, and read them back."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import file_system, open_output, stored
from carestar.llm.token_blocks import BlockWriter, read_documents
from carestar.llm.vocabularies import library_encoder


def write_token_files(texts: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``key``.

    ``tokenizer`` is a ``tokenizers`` JSON file. Returns the stored list of files: part
    (their order), file, n_documents, n_ids and start (ids in the files before). Rows are
    dealt out by ranges of the key, one file for each; a NULL key comes first, rows with
    equal keys are in order of their text, and a NULL text has only the end id. A repeated
    task writes a new file, and only files in the list count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, documents = library_encoder(tokenizer), None, 0
        file = f"{folder}/{uuid.uuid4().hex}.ids"
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            writer = writer or BlockWriter(open_output(file))
            documents += len(batch)
            found = encoder.encode_all(t or "" for t in batch.column(1).to_pylist())
            for k, ids in zip(batch.column(0).to_pylist(), found, strict=True):
                writer.add(k, np.append(np.frombuffer(ids, "<u4"), end))
        if documents:
            row = {"part": TaskContext.get().partitionId(), "file": file, "n_documents": documents, "n_ids": writer.close()}
            yield pa.RecordBatch.from_pylist([row])

    ordered = texts.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key, text)
    files = stored(ordered.mapInArrow(write, "part long, file string, n_documents long, n_ids long"), "token-files")
    # One row per file, so one task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def token_file_digests(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read listed files: one row per document with ``key``, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers. Each file is read block by block in one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                system, path = file_system(file["file"])
                rows, start = [], file["start"]
                with system.open_input_file(path) as source:
                    for k, ids in read_documents(source):
                        rows.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
