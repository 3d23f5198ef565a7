"""How full each department was on every day, from the moments when patients come and go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000  # microseconds


def _of_day(at: Column) -> Column:
    """Microseconds since midnight of a wall-clock time."""
    return ((F.hour(at) * 60 + F.minute(at)) * 60).cast("long") * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")


def department_census(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Arrivals, peak and average occupancy and hours over capacity per department and day.

    A patient is present from the start of an encounter until its discharge, that moment
    excluded. Encounters that lack a time, don't end after they begin or name an unknown
    department are left out, as are days without anyone present.

    Stays are never spread over their days: each is a +1 and a -1, summed per moment. The
    number present at midnight is carried from day to day in one row per department and day,
    and each day is then swept on its own, so a busy department is divided by days. Days on
    which nobody comes or goes are filled in from the count that was carried.
    """
    start, end = F.col("encounter_date"), F.col("discharge_date")

    def moment(day: Column, micro: Column, change: int, arrivals: int) -> Column:
        return F.struct(day.alias("census_date"), micro.alias("_at"), F.lit(change).alias("_change"), F.lit(arrivals).alias("_arrivals"))

    midnight = F.lit(0).cast("long")
    moments = F.array(  # each day that is swept also has a moment at midnight
        moment(start.cast("date"), _of_day(start), 1, 1), moment(end.cast("date"), _of_day(end), -1, 0),
        moment(start.cast("date"), midnight, 0, 0), moment(end.cast("date"), midnight, 0, 0),
    )
    changes = (
        encounters.where(end > start).join(departments.select("department_id"), "department_id", "left_semi")
        .select("department_id", F.inline(moments))
        .groupBy("department_id", "census_date", "_at").agg(F.sum("_change").alias("_change"), F.sum("_arrivals").alias("arrivals"))
    )

    days = Window.partitionBy("department_id").orderBy("census_date")
    carried = (
        changes.groupBy("department_id", "census_date").agg(F.sum("_change").alias("_net"))
        .withColumn("_after", F.sum("_net").over(days))
        .withColumn("_next", F.lead("census_date").over(days))
        .join(departments.select("department_id", "department_name", "capacity"), "department_id")
    )

    sweep = Window.partitionBy("department_id", "census_date").orderBy("_at")
    spans = (
        changes.withColumn("_since_midnight", F.sum("_change").over(sweep))
        .withColumn("_length", F.lead("_at", 1, _DAY).over(sweep) - F.col("_at"))
        .join(carried.withColumn("_before", F.col("_after") - F.col("_net")), ["department_id", "census_date"])
        .withColumn("_present", F.col("_before") + F.col("_since_midnight"))
    )
    over = F.when(F.col("capacity").isNotNull(), F.when(F.col("_present") > F.col("capacity"), F.col("_length")).otherwise(0))
    busy = spans.groupBy("department_id", "census_date", "department_name", "capacity").agg(
        F.sum("arrivals").alias("arrivals"), F.max("_present").alias("peak_present"),
        (F.sum(F.col("_present") * F.col("_length")) / _DAY).alias("average_present"), (F.sum(over) / (_DAY / 24)).alias("hours_over_capacity"),
    )

    first, last = F.date_add("census_date", 1), F.date_sub("_next", 1)
    quiet = carried.where((F.col("_after") > 0) & (first <= last)).select(
        "department_id", F.explode(F.sequence(first, last)).alias("census_date"), "department_name", "capacity",
        F.lit(0).cast("long").alias("arrivals"), F.col("_after").alias("peak_present"), F.col("_after").cast("double").alias("average_present"),
        F.when(F.col("capacity").isNotNull(), F.when(F.col("_after") > F.col("capacity"), 24.0).otherwise(0.0)).alias("hours_over_capacity"),
    )
    return busy.where("peak_present > 0").unionByName(quiet)


# Reference SQL (DuckDB dialect, source tables as views): every stay on each of its days, and
# those present counted anew at each moment when the count can change.
DEPARTMENT_CENSUS_SQL = """
WITH stays AS (
  SELECT e.encounter_date AS s, e.discharge_date AS t, d.department_id
  FROM encounters e JOIN (SELECT DISTINCT department_id FROM departments) d USING (department_id)
  WHERE e.discharge_date > e.encounter_date
),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', s)::TIMESTAMP, t - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM stays
),
parts AS (
  SELECT department_id, day, greatest(s, day) AS s, least(t, day + INTERVAL 1 DAY) AS t, s >= day AS arrives FROM days
),
moments AS (SELECT department_id, day, s AS m FROM parts UNION SELECT department_id, day, t FROM parts),
spans AS (
  SELECT *, lead(m) OVER (PARTITION BY department_id, day ORDER BY m) AS until FROM moments
),
counted AS (
  SELECT x.department_id, x.day, x.m, epoch_us(x.until) - epoch_us(x.m) AS us, count(*) AS present
  FROM spans x JOIN parts p ON p.department_id = x.department_id AND p.day = x.day AND p.s <= x.m AND p.t > x.m
  GROUP BY ALL
),
arrived AS (SELECT department_id, day, count(*) FILTER (arrives) AS arrivals FROM parts GROUP BY ALL)
SELECT c.department_id, CAST(c.day AS DATE) AS census_date, d.department_name, d.capacity, a.arrivals, max(present) AS peak_present,
       CAST(sum(present * us) / 86400000000 AS DOUBLE) AS average_present,
       CASE WHEN max(d.capacity) IS NOT NULL THEN CAST(coalesce(sum(us) FILTER (present > d.capacity), 0) / 3600000000 AS DOUBLE) END AS hours_over_capacity
FROM counted c JOIN departments d USING (department_id) JOIN arrived a USING (department_id, day)
GROUP BY ALL
"""
