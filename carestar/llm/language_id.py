"""Language of a text by compression: the dictionary of its own language makes it smallest.

For each language a bounded sample of labelled texts becomes a raw-content dictionary of
zstandard. A text is compressed with every dictionary; the smallest result names the
language, and the margin to the second smallest tells how sure that is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts sampled for a language, and characters taken from the middle of each.
SAMPLED_TEXTS = 64
SAMPLED_CHARACTERS = 2_000
#: Bytes compressed at once. A long text would otherwise mostly be described by itself.
BLOCK = 4_096
LEVEL = 5
#: Below this margin between the smallest and the second smallest size, a guess is rejected.
LEAST_MARGIN = 0.01
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case words with single blanks: signs, digits and capitals say little about a language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, bytes]:
    """A dictionary of sample text for each language, at most ``SAMPLED_TEXTS`` * ``SAMPLED_CHARACTERS`` characters.

    The texts with the smallest hashes are taken, so the sample depends on the texts alone and
    copies count once. Rows without a text or language are left out. The languages come in
    the order of their number of texts, the most common first.
    """
    known = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull())
    hashed = known.select(F.col(language).alias("_lang"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    order = Window.partitionBy("_lang").orderBy("_hash")
    chosen = hashed.select("_lang", "_hash").distinct().withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= SAMPLED_TEXTS)
    middle = F.greatest(F.floor((F.length("_text") - SAMPLED_CHARACTERS) / 2), F.lit(0)) + 1
    piece = F.substring("_text", middle, F.lit(SAMPLED_CHARACTERS))
    # SAMPLED_TEXTS rows for each language, whatever the size of the corpus.
    sample = hashed.join(F.broadcast(chosen), ["_lang", "_hash"]).groupBy("_lang", "_hash").agg(F.min(piece).alias("piece"))
    common = hashed.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").collect()
    texts: dict[str, list[str]] = {row["_lang"]: [] for row in common}
    for row in sample.orderBy("_lang", "_hash").collect():
        texts[row["_lang"]].append(row["piece"])
    return {name: _letters(" ".join(pieces)) for name, pieces in texts.items()}


class Guesser:
    """Compresses texts with the dictionary of each language; of equal sizes the first language wins."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = list(samples)
        self._compressors = []
        for name in self.names:
            dictionary = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language and the margin, the share by which the second smallest size is larger."""
        data = _letters(text or "")
        if not self.names or not data:
            return UNKNOWN, 0.0
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), place) for place, c in enumerate(self._compressors))
        return self.names[sizes[0][1]], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(
    texts: DataFrame, samples: dict[str, bytes], key: str = "doc_id", text: str = "text", least_margin: float = LEAST_MARGIN
) -> DataFrame:
    """The language of every whole text: ``key``, guess, margin (0 to 1) and accepted.

    ``guess`` is the likeliest of the learned languages, or ``und`` for a text that is NULL or has no
    letter; ``accepted`` is false for these and where the margin is narrower than
    ``least_margin``. With one learned language the margin is 1, with none all texts are ``und``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = Guesser(samples)
        for batch in batches:
            found = [guesser.guess(t) for t in batch.column(1).to_pylist()]
            margins = [m for _, m in found]
            accepted = [g != UNKNOWN and m >= least_margin for g, m in found]
            columns = [batch.column(0), pa.array([g for g, _ in found], pa.string()), pa.array(margins, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "guess", "margin", "accepted"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(judge, f"`{key}` {kind}, guess string, margin double, accepted boolean")
