"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout accepted for observation times and for holiday dates.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def normalize_query(key_word: Column | str) -> Column:
    """Fold a raw keyword to its ranking key: Unicode lower case, no trimming."""
    return F.lower(_col(key_word))


def cheat_flag(cheat_tag: Column | str, key: str) -> Column:
    """Value of one fraud flag; NULL when the map is NULL or lacks the key."""
    return F.try_element_at(_col(cheat_tag), F.lit(key))


def report_dates(run_date: str) -> tuple[str, str]:
    """Report day (run date - 1) and comparison day (report day - 1)."""
    day = _dt.date.fromisoformat(run_date)
    report = day - _dt.timedelta(days=1)
    return report.isoformat(), (report - _dt.timedelta(days=1)).isoformat()


def shift_day(day: str, days: int) -> str:
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=days)).isoformat()


def rank_change(before: Column | str, now: Column | str) -> Column:
    """Positive when the product climbed; NULL for new entrants."""
    return _col(before) - _col(now)


def exposure_share(cnt: Column | str, total: Column | str) -> Column:
    return _col(cnt).cast("double") / _col(total).cast("double")


def parse_timestamp_strict(text: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, else NULL."""
    c = _col(text)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_date_strict(text: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd`` naming a real date, else NULL."""
    c = _col(text)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(value: Column | str) -> Column:
    """NaN compares greater than every number in Spark; make it NULL instead."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
