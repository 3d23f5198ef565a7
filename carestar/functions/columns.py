"""Scalar column functions.

Each returns a ``Column`` built only from ``pyspark.sql.functions`` so it runs inside
whole-stage codegen. Arguments accept a column name or a ``Column``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Encounter type value that marks an inpatient stay; compared exactly (case and blanks).
INPATIENT = "Inpatient"
# Claim status value that marks a paid claim; compared exactly.
PAID = "Paid"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: ColumnOrName) -> Column:
    """'yyyy-MM' text of a date or timestamp; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def month_name(c: ColumnOrName) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_col(c), "MMMM")


def date_key(c: ColumnOrName) -> Column:
    """Integer yyyyMMdd (year*10000 + month*100 + day) of a date or timestamp."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def age_years(dob: ColumnOrName, as_of: dt.date | ColumnOrName) -> Column:
    """Completed years from ``dob`` to ``as_of``.

    (yyyyMMdd(as_of) - yyyyMMdd(dob)) / 10000, truncated toward zero, so a 29 February
    birth gains a year on 1 March of a common year and a future birth gives 0 or less.
    """
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of)
    return ((date_key(ref) - date_key(dob)) / F.lit(10000)).cast("int")


def length_of_stay(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed days rounded half away from zero; 0 while the stay has no discharge."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return (
        F.when(_col(end).isNull(), F.lit(0))
        .otherwise(F.round(seconds / F.lit(86400.0), 0))
        .cast("int")
    )


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def inpatient_flag(encounter_type: ColumnOrName, inpatient: str = INPATIENT) -> Column:
    """1 for the exact inpatient label, else 0 (NULL types give 0)."""
    return F.when(_col(encounter_type) == F.lit(inpatient), 1).otherwise(0).cast("tinyint")


def default_zero(amount: ColumnOrName) -> Column:
    """A missing total becomes 0 (of the same type)."""
    return F.coalesce(_col(amount), F.lit(0))


def truncate_to_date(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp."""
    return _col(ts).cast("date")


def add_days(c: ColumnOrName, days: int, is_date: bool) -> Column:
    """``c`` plus ``days`` days, keeping its type (a timestamp keeps its time of day)."""
    if is_date:
        return F.date_add(_col(c), days)
    return _col(c) + F.make_dt_interval(F.lit(days))
