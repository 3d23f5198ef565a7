"""Late, repeated and divided changes of patients. All rows are made up for the tests."""

import datetime as dt

import pytest

from carestar.operators.asof import as_of_join
from carestar.operators.scd import scd2_history
from carestar.plans import patient_history
from carestar.plans.patients import ATTRS
from carestar.schemas import SOURCE_SCHEMAS
from carestar.sources.versions import VersionedTables

TS, D = dt.datetime, dt.date
BORN = D(1980, 1, 1)
PATIENTS = [(1, "Ann", "Lee", BORN, "F", "A"), (2, "Bo", None, BORN, "M", "B"), (3, "Cy", "Ray", BORN, "M", "C")]
UPDATES = [
    (1, 1, "Anna", "Lee", BORN, "F", "A", TS(2025, 3, 1)),
    (2, 1, "Ann", "Lee", BORN, "F", "A", TS(2025, 2, 1)),  # changes nothing, until update 5 comes before it
    (3, 2, "Bo", None, BORN, "M", "B", TS(2025, 1, 1)),
    (4, 9, "New", "One", None, None, None, TS(2025, 5, 1)),
    (5, 1, "Annie", "Lee", BORN, "F", "A", TS(2025, 1, 1)),
    (6, 9, "New", "Two", None, None, None, TS(2025, 5, 1)),  # same time, larger id
    (6, 9, "New", "Two", None, None, None, TS(2025, 5, 1)),
]


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3], [4, 5, 6]], [[6, 5], [4], [3, 2, 1, 0]], [[], [0, 1, 2, 3, 4, 5, 6], [1, 2]]])
def test_any_batches_give_the_full_history(spark, scratch, batches):
    patients = spark.createDataFrame(PATIENTS, SOURCE_SCHEMAS["patients"])

    def feed(places):
        return spark.createDataFrame([UPDATES[i] for i in places], SOURCE_SCHEMAS["patient_updates"])

    patient_history.start_patient_history(spark, scratch, patients, feed(batches[0]))
    for batch in batches[1:]:
        patient_history.apply_patient_updates(spark, scratch, feed(batch))
    full = scd2_history(patients, feed(range(len(UPDATES))), key="patient_id", attrs=ATTRS)
    assert sorted(map(str, patient_history.read_patient_history(spark, scratch).select(*full.columns).collect())) == sorted(map(str, full.collect()))
    version = VersionedTables(spark, scratch).version()
    assert patient_history.apply_patient_updates(spark, scratch, feed(range(len(UPDATES)))) == 0
    assert VersionedTables(spark, scratch).version() == version


def test_only_slices_of_named_patients_are_written(spark, scratch):
    patients = spark.createDataFrame([(i, "A", "B", BORN, "F", str(i)) for i in range(200)], SOURCE_SCHEMAS["patients"])
    patient_history.start_patient_history(spark, scratch, patients, spark.createDataFrame([], SOURCE_SCHEMAS["patient_updates"]))
    before = VersionedTables(spark, scratch).version()[1][patient_history.HISTORY]
    patient_history.apply_patient_updates(spark, scratch, spark.createDataFrame(UPDATES[:1], SOURCE_SCHEMAS["patient_updates"]))
    after = VersionedTables(spark, scratch).version()[1][patient_history.HISTORY]
    assert sum(before[p] != after[p] for p in before) == 1


def test_as_of_join_carries_states_over_buckets_and_ties(spark):
    states = spark.createDataFrame(
        [(1, 1, None, "first"), (1, 2, TS(2024, 1, 5, 12), "second"), (1, 3, TS(2024, 1, 5, 12), "third"), (2, 1, TS(2024, 6, 1), "late"), (None, 1, None, "nobody")],
        "k long, v int, since timestamp_ntz, name string",
    )
    times = [(1, TS(2023, 1, 1)), (1, TS(2024, 1, 5, 11, 59)), (1, TS(2024, 1, 5, 12)), (1, TS(2025, 9, 1)), (1, None), (2, TS(2024, 5, 31)), (2, TS(2024, 6, 1)), (3, TS(2024, 1, 1)), (None, TS(2024, 1, 1))]
    events = spark.createDataFrame(times + times[:1], "k long, at timestamp_ntz")
    got = [(r.k, r.at, r.name) for r in as_of_join(events, states, key="k", time="at", valid_from="since", order="v", columns=["name"]).collect()]
    names = ["first", "first", "third", "third", None, None, "late", None, None, "first"]
    assert sorted(map(str, got)) == sorted(str((*t, n)) for t, n in zip(times + times[:1], names, strict=True))
