"""Intermediate tables in the cluster's shared folder, and binary files beside them.

Everything that one job writes and another reads goes under ``spark.checkpoint.dir``, so a
lost executor takes no intermediate result with it.
"""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from carestar.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the table read back.

    Later steps then read the finished result instead of computing it again, and the
    planner knows its true size.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for binary files that tasks write and read directly."""
    return fresh_path(spark, name)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (a plain path is a local or mounted one) and its path there."""
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri[len("file:") :]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def open_output(uri: str):
    """A binary output stream; missing parent folders are created."""
    system, path = file_system(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A sequential binary input stream that reads ahead a bounded buffer."""
    system, path = file_system(uri)
    return system.open_input_stream(path, compression=None, buffer_size=1 << 20)
