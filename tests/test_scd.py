"""Patient history and upserts on a hand-made change feed (names are made up)."""

import datetime as dt

from carestar.operators.scd import latest_updates, scd1_upsert, scd2_history

ATTRS = ["name", "city"]
TS = dt.datetime


def frames(spark):
    snapshot = spark.createDataFrame([(1, "Ann", "Oslo"), (2, "Bo", None)], "id long, name string, city string")
    updates = spark.createDataFrame(
        [
            (10, 1, "Ann", "Bergen", TS(2025, 1, 5)),
            (11, 1, "Ann", "Bergen", TS(2025, 2, 7)),   # same as current: no version
            (12, 1, "Ann", "Oslo", TS(2025, 2, 9)),
            (12, 1, "Ann", "Oslo", TS(2025, 2, 9)),    # re-sent copy
            (13, 1, "Anne", "Oslo", TS(2025, 4, 1)),
            (9, 1, "Old", "Old", TS(2024, 12, 1)),     # older update arriving late
            (20, 3, "Cy", "Rome", TS(2025, 3, 3)),     # new patient
            (21, 2, "Bo", None, TS(2025, 3, 3)),       # NULL equals NULL: no version
        ],
        "update_id long, id long, name string, city string, updated_at timestamp_ntz",
    )
    return snapshot, updates


def test_history_versions(spark):
    snapshot, updates = frames(spark)
    rows = scd2_history(snapshot, updates, key="id", attrs=ATTRS).orderBy("id", "version").collect()
    got = [(r.id, r.version, r.name, r.city, r.valid_from, r.valid_to, r.is_current) for r in rows]
    assert got == [
        (1, 1, "Ann", "Oslo", None, TS(2024, 12, 1), False),
        (1, 2, "Old", "Old", TS(2024, 12, 1), TS(2025, 1, 5), False),
        (1, 3, "Ann", "Bergen", TS(2025, 1, 5), TS(2025, 2, 9), False),
        (1, 4, "Ann", "Oslo", TS(2025, 2, 9), TS(2025, 4, 1), False),
        (1, 5, "Anne", "Oslo", TS(2025, 4, 1), None, True),
        (2, 1, "Bo", None, None, None, True),
        (3, 1, "Cy", "Rome", TS(2025, 3, 3), None, True),
    ]


def test_upsert_keeps_keys_and_takes_latest(spark):
    snapshot, updates = frames(spark)
    dim = snapshot.selectExpr("CAST(id AS long) AS sk", "id", "name", "city")
    winners = latest_updates(updates, "id", ATTRS)
    out = {r.id: (r.sk, r.name, r.city) for r in
           scd1_upsert(dim, winners, key="id", surrogate="sk", attrs=ATTRS).collect()}
    assert out == {1: (1, "Anne", "Oslo"), 2: (2, "Bo", None), 3: (3, "Cy", "Rome")}
    again = {r.id: (r.sk, r.name, r.city) for r in scd1_upsert(
        spark.createDataFrame([(v[0], k, v[1], v[2]) for k, v in out.items()], "sk long, id long, name string, city string"),
        winners, key="id", surrogate="sk", attrs=ATTRS).collect()}
    assert again == out
