"""Default parameters of the table-level jobs.

A job run without a day processes the most recent one in its input; a job run without a
range covers every day present. The defaults are scalar subqueries, so they stay inside the
query plan instead of being fetched to the driver first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.columns import as_date


# Stands for a day of an empty table: it selects no rows, so the job gives an empty result.
NO_DAY = dt.date(1970, 1, 1)


def known_day(day, table: DataFrame, column: Column | str = "date", pick=F.max) -> dt.date:
    """``day`` as a date, or the greatest ``column`` of ``table`` when ``day`` is None.

    For jobs that name the day outside a query, such as the partition they replace.
    """
    if day is None:
        day = table.select(pick(column)).first()[0]
    return NO_DAY if day is None else dt.date.fromisoformat(str(day))


def resolve_day(day, table: DataFrame, column: str = "date") -> Column:
    """``day`` as a DATE column, or the greatest ``column`` of ``table`` when ``day`` is None."""
    if day is None:
        return table.select(F.max(column)).scalar()
    return as_date(day)
