"""Calendar period helpers. A period is identified by its start date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, date_format, lit, regexp_extract, trunc
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from featurewatch.functions.columns import column, scalar_types

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("day", *MONTHS_PER_PERIOD)


def period_column(df: DataFrame, date_col: str, grain: str = "day") -> Column:
    """Derive ``period`` from a date, timestamp or ``yyyy-MM-dd`` string column. Unparseable strings yield null."""
    _check_grain(grain)
    data_type = scalar_types(df, [date_col])[date_col]
    if isinstance(data_type, StringType):
        day = regexp_extract(column(date_col), r"^\d{4}-\d{2}-\d{2}", 0).try_cast(
            "date"
        )
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        day = column(date_col).cast("date")
    else:
        raise TypeError(
            f"{date_col} must hold dates, timestamps or text, not {data_type.simpleString()}"
        )
    return (day if grain == "day" else trunc(day, grain)).alias("period")


def filter_valid_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Drop rows with a null or unparseable date. They belong to no period; :func:`date_coverage` counts them."""
    has_period = period_column(df, date_col).isNotNull()
    return df.filter(column(date_col).isNotNull() & has_period)


def date_coverage(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row counting valid (``n_dated``), null (``n_null``) and unparseable (``n_unreadable``) dates."""
    n_valid = count(period_column(df, date_col))
    n_non_null = count(column(date_col))
    return df.agg(n_valid, count("*") - n_non_null, n_non_null - n_valid).toDF(
        "n_dated", "n_null", "n_unreadable"
    )


def period_starts(dates: Iterable[date | str], grain: str = "day") -> list[date]:
    """Return the sorted, distinct start dates of the periods containing ``dates``."""
    _check_grain(grain)
    parsed_dates = [
        date.fromisoformat(day) if isinstance(day, str) else day for day in dates
    ]
    if grain == "day":
        return sorted({date(day.year, day.month, day.day) for day in parsed_dates})
    period_months = MONTHS_PER_PERIOD[grain]
    return sorted(
        {
            date(day.year, day.month - (day.month - 1) % period_months, 1)
            for day in parsed_dates
        }
    )


def in_periods(
    df: DataFrame, date_col: str, dates: Iterable[date | str], grain: str = "day"
) -> Column:
    """Return a predicate matching rows in the periods containing ``dates``.

    Filters on a truncated date cannot be pushed down to Parquet, so a range filter on the raw column is added.
    """
    period = period_column(df, date_col, grain)
    starts = period_starts(dates, grain)
    if not starts:
        return lit(False)
    raw_type = df.schema[date_col].dataType
    lower = lit(starts[0]).cast(raw_type)
    upper = lit(_next_period_start(starts[-1], grain)).cast(raw_type)
    return (
        (column(date_col) >= lower) & (column(date_col) < upper) & period.isin(starts)
    )


def format_month(period: Column | str) -> Column:
    """Format a period as ``yyyyMM``."""
    return date_format(period, "yyyyMM")


def _next_period_start(start: date, grain: str) -> date:
    if grain == "day":
        return start + timedelta(days=1)
    year_offset, month_index = divmod(start.month - 1 + MONTHS_PER_PERIOD[grain], 12)
    return date(start.year + year_offset, month_index + 1, 1)


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
