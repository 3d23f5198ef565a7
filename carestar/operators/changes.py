"""What a new state of a table changes in the stored one, with stored surrogate keys kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.keys import assign_surrogate_keys


def _any_differs(columns: list[str]) -> Column:
    """Whether a column differs from its stored value; NULL equals NULL."""
    return reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"_stored.{c}")) for c in columns), F.lit(False))


def changed_rows(stored: DataFrame, fresh: DataFrame, natural: str, surrogate: str | None, ignored: list[str]) -> DataFrame:
    """Rows of ``fresh`` that ``stored`` lacks or holds with other values.

    Rows are matched by ``natural``, unique in both tables, NULL equal to NULL. They get the
    columns of ``stored``, their stored ``surrogate`` key (NULL for new rows), and two flags:
    ``_added``, and ``_changed`` if a column outside ``ignored`` differs.
    """
    columns = [c for c in stored.columns if c != surrogate]
    known = stored.select(F.col(natural).alias("_id"), F.struct(*stored.columns).alias("_stored"))
    met = fresh.select(*columns).join(known, F.col(natural).eqNullSafe(F.col("_id")), "left")
    key = [F.col(f"_stored.{surrogate}").alias(surrogate)] if surrogate else []
    compared = [c for c in columns if c != natural]
    added = F.col("_stored").isNull()
    return met.where(added | _any_differs(compared)).select(
        *key, *columns, added.alias("_added"), (~added & _any_differs([c for c in compared if c not in ignored])).alias("_changed")
    )


def with_new_keys(changes: DataFrame, natural: str, surrogate: str, largest: int) -> DataFrame:
    """Number the rows without a surrogate key from ``largest`` + 1, in the order of ``natural``."""
    keyed = changes.where(F.col(surrogate).isNotNull())
    new = assign_surrogate_keys(changes.where(F.col(surrogate).isNull()), natural, surrogate, start=largest + 1)
    return keyed.unionByName(new)


def replaced(stored: DataFrame, changes: DataFrame, natural: str) -> DataFrame:
    """``stored`` with changed rows replaced and new rows added; no row disappears."""
    rest = stored.join(changes.select(F.col(natural).alias("_id")), F.col(natural).eqNullSafe(F.col("_id")), "left_anti")
    return rest.unionByName(changes.select(*stored.columns))
