"""Groups of spellings that differ by one letter, each led by its most frequent form.

Two words are near if one insertion, deletion or replacement turns one into the other. Cut
a word into two disjoint chunks: the edit changes only one, and the other stands in the near
word at the same place or one letter further. So one side of the join contributes chunks,
the other its grams at those places. The changed half is cut in the same way once more, so
that words meet only if they agree in all but about a quarter; the distance decides then.

The number of words grows with the corpus, and a word's keys take several times the room that
its file suggests. So all joins are merge joins: none of these tables goes through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored

#: Letters of the Latin scripts of Western Europe.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000


def word_counts(texts: DataFrame, text: str = "text", least_length: int = 5, least: int = 3) -> DataFrame:
    """Words of at least ``least_length`` letters that occur ``least`` times or more: word and n.

    A-Z count as a-z; other letters stay as they are. NULL and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for content in batch.column(0).to_pylist():
                seen.update(WORD.findall(content.lower().decode()))  # bytes.lower changes A-Z only
                if len(seen) >= COUNTED_AT_ONCE:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    def rows(seen: Counter[str]) -> pa.RecordBatch:
        long_enough = [(w, n) for w, n in seen.items() if len(w) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long_enough], pa.string()), pa.array([n for _, n in long_enough], pa.int64())], names=["word", "n"])

    found = texts.where(F.col(text).isNotNull()).select(F.encode(text, "UTF-8").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _agreements(shift: int) -> Column:
    """Keys of a word without each quarter, as a near word with ``shift`` letters less has them."""
    size = F.length("word") - shift
    half = F.floor(size / 2)
    first, third = F.floor(half / 2), half + F.floor((size - half) / 2)
    cuts = [F.lit(0), first, half, third, size]
    keys = [
        F.xxhash64(size, F.lit(i), F.substring("word", F.lit(1), start), F.substring("word", end + shift + 1, size - end))
        for i, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words at distance one, each pair once: word, n, other and other_n."""
    chunks = words.select("word", "n", F.explode(_agreements(0)).alias("_key"))
    grams = words.select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.concat(_agreements(0), _agreements(1))).alias("_key")
    )
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    met = chunks.join(grams.hint("merge"), "_key").where(once & (F.levenshtein("word", "other", 1) == 1))
    return met.select("word", "n", "other", "other_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: word and root. Each step doubles the distance covered.

    A form occurs at least twice as often as its word, so there are no circles and few steps.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        reached = step.drop("_moved")
        if step.where("_moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The more frequent form that each word is probably a variant of.

    ``words`` holds distinct words with their counts (``word_counts``). A word's form is its near
    word with the largest count, the first in code-point order among equals, if that count is at
    least ``times`` the word's own. Columns: word, form and form_n (NULL without a form), root
    (the last form of the chain, or the word itself), n and n_near (number of near words).
    An empty table gives none.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("_less"), "other"))
    around = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    judged = words.join(around.hint("merge"), "word", "left")
    leads = -F.col("_best._less") >= times * F.col("n")
    judged = stored(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("_best.other")).alias("form"), F.when(leads, -F.col("_best._less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
