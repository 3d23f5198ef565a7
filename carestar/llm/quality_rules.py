"""Document quality rules in a cascade that stops at the first rejection.

Each task first runs all rules on a small sample of its own rows and notes how long each
rule takes and how often it rejects. It then tries the rules in order of rejections per
second, so most bad documents fall to cheap, selective rules. The order never changes
which documents are kept.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Documents of each task on which all rules are measured.
SAMPLED = 64


class Document:
    """A text and its measures, each computed when first asked for.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.encode().split(b"\n") if line.split(None, 1)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_dup_line_words(self) -> int:
        """Words in lines that equal an earlier line."""
        if not self.n_dup_lines:
            return 0
        lines = Counter(self.text.encode().split(b"\n"))
        return sum((times - 1) * len(line.split()) for line, times in lines.items() if times > 1)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any eight words in a row that occur twice or more in the text."""
        n = len(self.words)
        if n <= WINDOW:
            return 0
        places = dict(zip(self.words, range(n), strict=True))
        names = np.fromiter(map(places.__getitem__, self.words), np.int64, n)
        width = 1
        while width < WINDOW:  # names of runs twice as long come from pairs of names
            pairs = names[:-width] * (n + 1) + names[width:]
            _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            if len(counts) == len(pairs):
                return 0
            width *= 2
        edges = np.zeros(n + 1, np.int64)
        starts = np.flatnonzero(counts[names] > 1)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def base_failed(self) -> bool:
        return len(self.words) < 20 or 100 * self.n_repeat_words > 30 * len(self.words)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], bool]


def _common_word(document: Document) -> bool:
    return Counter(document.words).most_common(1)[0][1] > 0.3 * len(document.words)


_LETTER = re.compile(r"[^\W\d_]")

#: Each rejects texts that are plainly not prose in any language; thresholds are generous.
RULES = (
    Rule("too_short", lambda d: len(d.words) < 20),
    Rule("repeated_passages", lambda d: 100 * d.n_repeat_words > 30 * len(d.words)),
    Rule("many_symbols", lambda d: d.n_symbols > 0.1 * len(d.words)),
    Rule("repeated_lines", lambda d: d.n_dup_line_words > 0.3 * len(d.words)),
    Rule("odd_word_length", lambda d: not 2 * len(d.words) <= d.word_chars <= 15 * len(d.words)),
    Rule("few_letters", lambda d: len(_LETTER.findall(d.text)) < 0.6 * d.word_chars),
    Rule("one_word_repeated", lambda d: bool(d.words) and _common_word(d)),
)


def ordered_rules(rules: tuple[Rule, ...], sample: list[str | None]) -> list[Rule]:
    """The rules by rejections per second on the sample, best first."""
    scored = []
    for place, rule in enumerate(rules):
        documents = [Document(text) for text in sample]
        began = time.perf_counter()
        rejected = sum(rule.rejects(document) for document in documents)
        scored.append((-rejected / (time.perf_counter() - began + 1e-9), place))
    return [rules[place] for _, place in sorted(scored)]


def _keeps(document: Document, rules: list[Rule]) -> bool:
    return not any(rule.rejects(document) for rule in rules)


def _in_order(batches: Iterator[pa.RecordBatch], column: int, rules: tuple[Rule, ...]) -> Iterator[tuple[pa.RecordBatch, list[str | None], list[Rule]]]:
    order = None
    for batch in batches:
        texts = batch.column(column).to_pylist()
        if order is None and texts:
            order = ordered_rules(rules, random.Random(0).sample(texts, min(SAMPLED, len(texts))))
        yield batch, texts, order


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with all their columns.

    A NULL text is an empty one, which the default rules reject.
    """
    column = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, order in _in_order(batches, column, rules):
            yield batch.filter(pa.array([_keeps(Document(t), order) for t in texts], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


MEASURES = {"word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean"}


def quality_report(documents: DataFrame, key: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Measures and verdict of every document: ``key``, n_words, the measures and kept.

    ``kept`` is false for documents that fail the base conditions (under 20 words, or over
    30 % of the words in repeated passages); the cascade decides the others.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, order in _in_order(batches, 1, rules):
            found = []
            for document in map(Document, texts):
                row = {"n_words": len(document.words)} | {name: getattr(document, name) for name in MEASURES}
                found.append(row | {"kept": not document.base_failed and _keeps(document, order)})
            columns = [pa.array([row[name] for row in found], field) for name, field in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, *(name for name, _ in types)])

    out = {"n_words": "long"} | MEASURES | {"kept": "boolean"}
    types = [(name, pa.int64() if kind == "long" else pa.bool_()) for name, kind in out.items()]
    schema = ", ".join([f"`{key}` {dict(documents.dtypes)[key]}", *(f"{n} {k}" for n, k in out.items())])
    return documents.select(F.col(key), F.col(text)).mapInArrow(report, schema)
