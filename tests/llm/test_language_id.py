"""Languages by compression, on sentences made up for the tests and on held-out labelled texts."""

from pyspark.sql import functions as F

from carestar.llm.language_id import UNKNOWN, Guesser, identify_languages, learn_languages

ENGLISH = "the garden is behind the house and the children are playing there with the old dog"
GERMAN = "der garten liegt hinter dem haus und die kinder spielen dort mit dem alten hund"


def test_odd_texts_have_defined_results(spark):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (ENGLISH, "en"), (None, "en"), ("12 34", "xx"), ("words", None)], "text string, lang string")
    samples = learn_languages(labelled)
    assert list(samples) == ["en", "de"]
    rows = [(1, "The children are behind the house."), (2, "DIE KINDER SPIELEN HINTER DEM HAUS!"), (3, None), (4, ""), (5, "12 34 ..."), (None, "x"), (6, GERMAN * 2000), (6, "der hund und die kinder")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("guess", F.lit(1))
    found = [(r.doc_id, r.guess, r.accepted) for r in identify_languages(texts, samples).collect()]
    assert found[:5] == [(1, "en", True), (2, "de", True), (3, UNKNOWN, False), (4, UNKNOWN, False), (5, UNKNOWN, False)]
    assert found[5] == (None, "en", False)  # nothing speaks for either, so the more common language is named and rejected
    assert found[6:] == [(6, "de", True), (6, "de", True)]


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert learn_languages(none) == {}
    assert Guesser({}).guess("some text") == (UNKNOWN, 0.0)
    assert identify_languages(none.withColumn("doc_id", F.lit(1)), {}).count() == 0


def test_held_out_texts_are_recognized(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    samples = learn_languages(documents.where("doc_id % 2 = 0"))
    judged = identify_languages(documents.where("doc_id % 2 = 1"), samples).join(documents.select("doc_id", "lang"), "doc_id")
    right, total = judged.agg(F.sum((F.col("guess") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.98 * total
