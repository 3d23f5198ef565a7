"""Small hand-made source tables for edge cases, written to a Parquet folder.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from carestar.schemas import SOURCE_SCHEMAS

D = dt.date
TS = dt.datetime


def base_rows() -> dict[str, list[tuple]]:
    return {
        "specialties": [(1, "Cardiology", "CARD")],
        "departments": [(1, "Ward A", 1, 10)],
        "diagnosis_codes": [(1, "I10", "Hypertension"), (2, "E11", "Diabetes"), (3, "J45", "Asthma")],
        "procedure_codes": [(1, "00100", "Anesthesia"), (2, "99213", "Office visit")],
        "patients": [
            (1, "Ann", "Lee", D(1980, 5, 1), "F", "MRN1"),
            (2, "Bo", "Kim", D(2000, 2, 29), "M", "MRN2"),
            (3, "Cy", "Ray", D(1990, 1, 1), "M", "MRN3"),
        ],
        "providers": [(1, "Dee", None, "MD", 1, 1), (2, "Eve", "Fox", "DO", 1, None)],
        "encounters": [
            (1, 1, 1, "Inpatient", TS(2024, 1, 1, 10), TS(2024, 1, 3, 10), 1),
            (2, 1, 1, "ER", TS(2024, 1, 3, 11), TS(2024, 1, 3, 23), 1),
            (3, 1, 1, "Outpatient", TS(2024, 1, 3, 23, 30), TS(2024, 1, 4, 0, 10), 1),
            (4, 1, 1, "Outpatient", TS(2024, 2, 2, 10), TS(2024, 2, 2, 10, 30), 1),
            (5, 1, 1, "Outpatient", TS(2024, 2, 2, 15), TS(2024, 2, 2, 15, 30), 1),
            (6, 2, 1, "Inpatient", TS(2025, 1, 5, 8), None, 1),
            (7, 3, 2, "Outpatient", TS(2024, 3, 1, 9), TS(2024, 3, 1, 9, 20), 1),
        ],
        "encounter_diagnoses": [
            (1, 1, 1, 1), (2, 1, 2, 2), (3, 1, 3, 3), (4, 2, 1, 1),
        ],
        "encounter_procedures": [(1, 1, 1, D(2024, 1, 1)), (2, 1, 2, D(2024, 1, 2))],
        "billing": [
            (1, 1, Decimal("120.00"), Decimal("100.00"), D(2024, 1, 15), "Paid"),
            (2, 1, Decimal("60.00"), Decimal("50.00"), D(2024, 2, 10), "Paid"),
            (3, 1, Decimal("80.00"), Decimal("70.00"), D(2024, 3, 1), "Denied"),
            (4, 2, Decimal("40.00"), Decimal("30.00"), D(2024, 1, 20), "Pending"),
        ],
        "patient_updates": [],
    }


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    rows = rows or base_rows()
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
