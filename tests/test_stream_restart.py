"""Streamed fact appends that stop at any step and start again. All rows are made up for the tests."""

import pytest

from carestar.schemas import SOURCE_SCHEMAS
from carestar.sources.sinks import read_star_table
from carestar.sources.tables import SourceTables
from carestar.streaming import jobs as streams
from carestar.streaming import warehouse
from tests.fixtures import base_rows, write_tables

TABLES = ["fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures"]


def land(spark, folder, encounters):
    spark.createDataFrame(encounters, SOURCE_SCHEMAS["encounters"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("step", ["_record", "write_month_partitioned_fact", "append_rows"])
def test_a_replayed_batch_adds_nothing_twice(spark, scratch, monkeypatch, step):
    src = SourceTables(spark, write_tables(spark, f"{scratch}/src"))
    arrivals, root = base_rows()["encounters"], f"{scratch}/stored"
    warehouse.prepare_fact_target(src, root)

    def load():
        stream = streams.read_stream(spark, f"{scratch}/landing", "encounters")
        warehouse.fact_append(stream, src, root, f"{scratch}/checkpoint")

    land(spark, f"{scratch}/landing", arrivals[3:])
    load()
    land(spark, f"{scratch}/landing", arrivals[:3])
    finish = getattr(warehouse, step)
    with monkeypatch.context() as patch:

        def stop_after(*args, **kwargs):
            finish(*args, **kwargs)
            raise RuntimeError("stopped")

        patch.setattr(warehouse, step, stop_after)
        with pytest.raises(Exception, match="stopped"):
            load()
    load()
    land(spark, f"{scratch}/landing", arrivals[:1])  # sent again
    load()
    rows = {name: read_star_table(spark, root, name).collect() for name in TABLES}
    assert sorted(r.encounter_id for r in rows["fact_encounters"]) == [1, 2, 3, 4, 5, 6]
    keys = {r.encounter_id: r.encounter_key for r in rows["fact_encounters"]}
    assert len(set(keys.values())) == 6
    for name, links in (("bridge_encounter_diagnoses", 4), ("bridge_encounter_procedures", 2)):
        assert len(rows[name]) == len({r.bridge_id for r in rows[name]}) == links
        assert all(keys[r.encounter_id] == r.encounter_key for r in rows[name])
