"""Surrogate keys: dense, in natural-key order, independent of partitioning."""

from pyspark.sql import functions as F

from carestar.operators.keys import assign_surrogate_keys, lower_median, value_at


def test_keys_are_dense_ranks_whatever_the_partitioning(spark):
    ids = [7, 1000003, 5, 999, 12, 40, 41, 3_000_000_001, 2, 88] * 1
    base = spark.createDataFrame([(i,) for i in ids], "id long")
    expected = {v: k + 1 for k, v in enumerate(sorted(ids))}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, shuffles in ((1, 1), (5, 4), (7, 300)):
            spark.conf.set("spark.sql.shuffle.partitions", shuffles)
            got = {r.id: r.k for r in assign_surrogate_keys(base.repartition(parts), "id", "k").collect()}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_keys_over_many_blocks_of_cells_and_negative_ids(spark):
    ids = [-5, -3_000_000_000, 0, 999_999, 1_000_000, 2_500_000_000, 9_000_000_000_000_000_000, 12]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r.id for r in assign_surrogate_keys(df, "id", "k").orderBy("k").collect()]
    assert got == sorted(ids)


def test_null_key_sorts_first_and_start_offsets_keys(spark):
    df = spark.createDataFrame([(None,), (3,), (1,)], "id long")
    got = sorted((r.k, r.id) for r in assign_surrogate_keys(df, "id", "k", start=11).collect())
    assert got == [(11, None), (12, 1), (13, 3)]


def test_string_keys_follow_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("B",)], "t string")
    got = [r.t for r in assign_surrogate_keys(df, "t", "k").orderBy("k").collect()]
    assert got == [None, "B", "a", "b"]


def test_numbered_rows_are_dealt_out_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        keyed = assign_surrogate_keys(spark.range(100).withColumn("wide", F.lit("x")), "id", "k")
        plan = keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(_cell" in plan and "hashpartitioning(coalesce(_cell" not in plan


def test_days_and_fractions_are_numbered_in_order(spark):
    for kind, values in (("date", ["1969-12-30", "1970-01-02", "2024-02-29"]), ("double", ["-2.5", "-0.5", "0.25", "7.0"]), ("decimal(12,2)", ["-1.50", "0.25", "0.75"])):
        df = spark.createDataFrame([(None,), *((v,) for v in reversed(values))], "v string").select(F.col("v").cast(kind).alias("v"))
        assert [r.v for r in assign_surrogate_keys(df, "v", "k").orderBy("k").select(F.col("v").cast("string")).collect()] == [None, *values]


def test_lower_median(spark):
    df = spark.range(1, 11).select((F.col("id") * 3).alias("v"))
    assert lower_median(df, "v") == 15
    assert lower_median(df.where("v < 30"), "v") == 15


def test_sizing_for_large_inputs(spark):
    from carestar.session import configure_for_input

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert configure_for_input(spark, 100 * 1024**4) == 100_000
        assert configure_for_input(spark, 10 * 1024**3) == 200
        assert configure_for_input(spark, 1024**4) == 4096
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))


def test_value_at_a_place_across_cells(spark):
    ids = [5, 7, 2_500_000, 2_500_001, 9_000_000_000]
    df = spark.createDataFrame([(i,) for i in [*ids[::-1], None]], "id long")
    assert [value_at(df, "id", place) for place in range(1, 7)] == [*ids, None] and value_at(df, "id", 0) is None
