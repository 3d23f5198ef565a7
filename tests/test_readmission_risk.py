"""Risk of a return: what the model may know, and whether it tells returning patients apart."""

import datetime as dt
import math

from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans.readmission_risk import discharged_stays, score_stays, train_risk_model

CUTOFF = dt.date(2026, 1, 1)


def test_later_events_change_neither_features_nor_model(spark, sf_dir, scratch):
    model = jobs.star_from_sources(jobs.SourceTables(spark, sf_dir))
    fact, patients, specialties = model.fact_encounters, model.dim_patient, model.dim_specialty
    stays = discharged_stays(fact, patients, specialties).checkpoint()

    returns = {r.index_encounter_id for r in jobs.readmission_pairs_star(spark, sf_dir).collect()}
    labels = {r.encounter_id: r.readmitted for r in stays.collect()}
    assert {e for e, readmitted in labels.items() if readmitted} == returns

    # Nothing from the cutoff on: the same features of earlier stays, and so the same model.
    early = fact.where((F.col("encounter_date") < CUTOFF) & (F.coalesce("discharge_date", "encounter_date") < CUTOFF))
    known = discharged_stays(early, patients, specialties).checkpoint()
    before = F.col("discharge_date") < F.date_sub(F.lit(CUTOFF), 30)
    dated = stays.join(early.select("encounter_id"), "encounter_id", "left_semi").where(before)
    assert dated.exceptAll(known.where(before)).count() == 0
    train_risk_model(stays, CUTOFF, f"{scratch}/all")
    train_risk_model(stays.where(before), CUTOFF, f"{scratch}/early")
    scores = [{r.encounter_id: r.risk for r in score_stays(stays, f"{scratch}/{name}").collect()} for name in ("all", "early")]
    assert all(math.isclose(risk, scores[1][e], rel_tol=1e-6) for e, risk in scores[0].items())


def test_returning_patients_have_higher_risk(spark, data_root):
    rows = jobs.readmission_risk(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) > 300 and all(0 < r.risk < 1 for r in rows)
    returned, others = ([r.risk for r in rows if r.readmitted == kind] for kind in (True, False))
    assert sum(returned) / len(returned) > sum(others) / len(others)
    share = len(returned) / len(rows)  # the best that one share for all stays could do
    loss = -sum(math.log(r.risk if r.readmitted else 1 - r.risk) for r in rows) / len(rows)
    assert loss < -(share * math.log(share) + (1 - share) * math.log(1 - share))
