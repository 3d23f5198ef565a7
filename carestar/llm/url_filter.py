"""URL verdicts from path rules, and exact list membership from cascaded Bloom filters.

A first Bloom filter holds the listed keys. Some keys of the corpus that aren't listed pass
it by chance; a second filter holds those, a third the listed keys that pass the second,
and so on until nothing passes by chance. As every key of the corpus took part, the answer
is exact for all of them, and looking a key up needs no join.
"""

from __future__ import annotations

import csv
import io
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import open_input, stored

#: Keys whose filters one task builds; their slice of the key space has filters of its own.
KEYS_PER_SLICE = 1_000_000
#: Filters up to this size are sent to all tasks at once; larger sets take several passes.
BROADCAST_BYTES = 256 << 20
#: Hosts and words in host names that mark sources of junk, by category.
JUNK_HOSTS = os.path.join(os.path.dirname(os.path.abspath(__file__)), "junk_hosts.csv")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class PathRule:
    """Applies to a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment, or ''."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[PathRule, ...], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, or NULL."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*(F.when(rule.fits(host, path), F.lit(value(rule))) for rule in ordered))


def listed_host(host: Column, table: str = JUNK_HOSTS) -> Column:
    """Whether a table of categories names the host.

    The CSV table has the columns category, match and value. A value matches as a ``host``
    with its subdomains, as a ``word`` between dots and hyphens, or as any ``part`` of the name.
    """
    values: dict[str, list[str]] = {"host": [], "word": [], "part": []}
    with open_input(table) as data:
        for row in csv.DictReader(io.StringIO(data.read().decode())):
            values[row["match"]].append(re.escape(row["value"].lower()))
    forms = {"host": r"(^|\.)({})(:\d+)?$", "word": r"(^|[.-])({})($|[.:-])", "part": "({})"}
    patterns = [forms[match].replace("{}", "|".join(own)) for match, own in values.items() if own]
    return host.rlike("|".join(patterns)) if patterns else F.lit(False)


def _places(first: np.ndarray, second: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """Bits of each key on one level, a row per key."""
    salt = np.uint64((level * 0x9E3779B97F4A7C15 + 1) & (2**64 - 1))
    mixed = (first ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    step = (second * np.uint64(0x94D049BB133111EB) ^ salt) | np.uint64(1)
    return (mixed[:, None] + np.arange(hashes, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


def _passes(keys: np.ndarray, level: int, hashes: int, bits: int, packed: bytes) -> np.ndarray:
    at = _places(keys[:, 0], keys[:, 1], level, hashes, bits)
    held = np.frombuffer(packed, np.uint8)[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)
    return (held & 1).all(axis=1)


def build_levels(listed: np.ndarray, others: np.ndarray) -> list[tuple[int, int, bytes]]:
    """(hashes, bits, filter) of each level for keys given as two 64-bit hashes each."""
    levels, inside, outside = [], listed, others
    while len(inside):
        chance = min(0.5, max(1e-4, len(inside) / (len(outside) + 1))) if not levels else 0.5
        hashes = max(1, round(-math.log2(chance)))
        bits = max(64, math.ceil(len(inside) * hashes / math.log(2)))
        held = np.zeros(-(-bits // 8) * 8, np.uint8)
        held[_places(inside[:, 0], inside[:, 1], len(levels), hashes, bits).ravel().astype(np.int64)] = 1
        levels.append((hashes, bits, np.packbits(held, bitorder="little").tobytes()))
        inside, outside = outside[_passes(outside, len(levels) - 1, *levels[-1])], inside
        if len(levels) > 200:
            raise ValueError("a listed key and another have the same hashes")
    return levels


def is_listed(keys: np.ndarray, levels: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Whether each key is listed: it is if an odd number of levels lets it pass in a row."""
    passed, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for number, level in enumerate(levels):
        open_ = open_[_passes(keys[open_], number, *level)]
        passed[open_] += 1
    return passed % 2 == 1


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit("second"), key).alias("_h2")]


def _pairs(first, second) -> np.ndarray:
    return np.stack([np.asarray(first, np.int64).view(np.uint64), np.asarray(second, np.int64).view(np.uint64)], axis=1)


def cascade(keys: DataFrame, key: str, listed: str) -> DataFrame:
    """Filters over the complete key universe: a stored table (slice, slices, level, hashes, bits, filter).

    ``keys`` may repeat keys; a key is listed if any of its rows has ``listed`` true.
    """
    universe = keys.groupBy(*_hashes(key)).agg(F.coalesce(F.max(listed), F.lit(False)).alias("_listed"))
    universe = stored(universe, "url-keys")
    slices = universe.count() // KEYS_PER_SLICE + 1
    schema = "slice int, slices int, level int, hashes int, bits long, filter binary"

    def build(keys_of: pd.DataFrame) -> pd.DataFrame:
        pairs, inside = _pairs(keys_of["_h1"], keys_of["_h2"]), keys_of["_listed"].to_numpy(bool)
        number = int(keys_of["_slice"].iloc[0])
        rows = [(number, slices, level, *parts) for level, parts in enumerate(build_levels(pairs[inside], pairs[~inside]))]
        return pd.DataFrame(rows, columns=["slice", "slices", "level", "hashes", "bits", "filter"])

    sliced = universe.withColumn("_slice", F.pmod("_h1", F.lit(slices)).cast("int"))
    return stored(sliced.groupBy("_slice").applyInPandas(build, schema), "url-filters")


def with_membership(rows: DataFrame, key: str, filters: DataFrame, into: str, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` with a boolean column ``into``: whether ``key`` is listed. All keys must be of the filters' universe."""
    sizes = filters.groupBy("slice", "slices").agg(F.sum(F.octet_length("filter")).alias("size")).orderBy("slice").collect()
    passes: list[list[int]] = [[]]
    room = most_bytes
    for row in sizes:  # a row per slice of a million keys
        if row["size"] > room and passes[-1]:
            passes.append([])
            room = most_bytes
        passes[-1].append(row["slice"])
        room -= row["size"]
    slices = sizes[0]["slices"] if sizes else 1
    hashed = rows.select("*", *_hashes(key)).withColumn("_slice", F.pmod("_h1", F.lit(slices)).cast("int"))
    listed = {s for group in passes for s in group}
    result = None
    for group in passes:
        here = hashed
        if len(passes) > 1:
            apart = F.col("_slice").isin(group)
            here = hashed.where(apart | ~F.col("_slice").isin(list(listed)) if group is passes[0] else apart)
        part = _looked_up(here, filters.where(F.col("slice").isin(group)) if group else filters, into)
        result = part if result is None else result.union(part)
    return result


def _looked_up(rows: DataFrame, filters: DataFrame, into: str) -> DataFrame:
    levels: dict[int, list] = {}
    for row in filters.orderBy("slice", "level").collect():  # at most BROADCAST_BYTES
        levels.setdefault(row["slice"], []).append((row["hashes"], row["bits"], bytes(row["filter"])))
    sent = rows.sparkSession.sparkContext.broadcast(levels)
    out = rows.drop("_h1", "_h2", "_slice", into).withColumn(into, F.lit(True))
    first, second, place = (rows.columns.index(c) for c in ("_h1", "_h2", "_slice"))
    kept = [i for i, c in enumerate(rows.columns) if c not in ("_h1", "_h2", "_slice", into)]

    names = out.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, slice_of = _pairs(batch.column(first), batch.column(second)), np.asarray(batch.column(place))
            found = np.zeros(len(batch), bool)
            for number in np.unique(slice_of).tolist():
                own = slice_of == number
                found[own] = is_listed(keys[own], sent.value.get(number, []))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(found)], names=names)

    return rows.mapInArrow(look_up, out.schema)
