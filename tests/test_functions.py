"""Tests for column expressions against plain Python reference results."""

import math
import random
import struct
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from featurewatch.functions import stability
from featurewatch.functions.columns import require_columns, scalar_types
from featurewatch.functions.periods import in_periods, period_column, period_starts
from featurewatch.functions.sample_size import max_sample_size, sample_size
from featurewatch.functions.text import format_float
from tests.support import INF, NAN, rows


def test_format_float_uses_shortest_representation(table):
    cases = {
        2.35: "2.35",
        70.0: "70.0",
        1.25e7: "1.25E7",
        1e-4: "1.0E-4",
        2e23: "2.0E23",
        -1e100: "-1.0E100",
    }
    cases |= {INF: "Infinity", -INF: "-Infinity", NAN: "NaN", None: None}
    df = table("x double, wanted string", cases.items())
    assert all(
        actual == expected
        for actual, expected in rows(df, format_float(col("x")), "wanted")
    )
    float32_df = table("x float", [(2.35,), (1e10,), (3e10,)])
    assert rows(float32_df, format_float(col("x"), "float")) == [
        ("1.0E10",),
        ("2.35",),
        ("3.0E10",),
    ]


def test_doubles_round_trip_with_same_digit_count_as_repr(table):
    rng = random.Random(1)
    values = [
        value
        for _ in range(3000)
        if math.isfinite(value := struct.unpack("d", rng.randbytes(8))[0])
    ]
    for value, formatted in rows(
        table("x double", zip(values)), "x", format_float(col("x"))
    ):
        assert float(formatted) == value
        digit_counts = [
            len(Decimal(text).normalize().as_tuple().digits)
            for text in (formatted, repr(value))
        ]
        assert digit_counts[0] == digit_counts[1]


def test_shares_round_half_up(table):
    pairs = [
        (n, total)
        for total in (3, 64, 320, 1600, 200_000, 10**12)
        for n in (0, 1, 2, total - 1, total)
    ]
    df = table("n bigint, total bigint", pairs)
    for n, total, share in rows(
        df, "n", "total", stability.share(col("n"), col("total"))
    ):
        assert share == math.floor(Fraction(n, total) * 10**5 + Fraction(1, 2)) / 10**5


def test_psi_terms(table):
    cases = [
        (0.25, 0.5, 0.1733),
        (0.5, 0.25, 0.1733),
        (0.25, 0.0, 5.4099),
        (0.3, 0.3, 0.0),
        (0.3, None, None),
    ]
    df = table("a double, e double, wanted double", cases)
    assert all(
        actual == expected
        for actual, expected in rows(df, stability.term(col("a"), col("e")), "wanted")
    )
    with pytest.raises(ValueError, match="epsilon"):
        stability.term(col("a"), col("e"), 0)


@pytest.mark.parametrize(
    ("confidence", "margin", "sizes"),
    [
        (90, 5, [0, 1, 10, 74, 214, 264, 271]),
        (95, 5, [0, 1, 10, 80, 278, 370, 385]),
        (99, 5, [0, 1, 10, 88, 400, 623, 664]),
        (95, 1, [0, 1, 10, 99, 906, 4900, 9513]),
        (95, 1e-200, [0, 1, 10, 100, 1000, 10_000, 1_000_000]),
        (95, 1e200, [0, 1, 1, 1, 1, 1, 1]),
    ],
)
def test_sample_sizes(table, confidence, margin, sizes):
    df = table("n bigint", zip([0, 1, 10, 100, 1000, 10_000, 1_000_000]))
    assert (
        sorted(size for (size,) in rows(df, sample_size(col("n"), confidence, margin)))
        == sizes
    )


def test_max_sample_size():
    assert max_sample_size(95, 5) == 385
    assert max_sample_size(95, 1e-200) > 10**18


@pytest.mark.parametrize(
    ("grain", "start"),
    [
        ("day", date(2024, 12, 31)),
        ("month", date(2024, 12, 1)),
        ("quarter", date(2024, 10, 1)),
        ("year", date(2024, 1, 1)),
    ],
)
def test_periods_support_dates_timestamps_and_strings(table, grain, start):
    timestamps = [
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        datetime(2023, 12, 31),
    ]
    df = table(
        "d date, t timestamp_ntz, s string",
        [(ts.date(), ts, str(ts.date())) for ts in timestamps],
    )
    assert period_starts(["2024-12-31"], grain) == [start]
    for name in df.columns:
        assert rows(
            df.filter(in_periods(df, name, ["2024-12-31"], grain)),
            period_column(df, name, grain),
        ) == [(start,)]


def test_rejects_invalid_columns_and_grain(table):
    df = table("month int, tags array<string>", [])
    with pytest.raises(TypeError, match="must hold dates"):
        period_column(df, "month")
    with pytest.raises(ValueError, match="grain"):
        period_column(df, "month", "fortnight")
    with pytest.raises(ValueError, match="no column named absent"):
        require_columns(df, ["absent"])
    with pytest.raises(ValueError, match="more than once"):
        require_columns(df, ["month", "month"])
    with pytest.raises(TypeError, match="nested"):
        scalar_types(df, ["tags"])
