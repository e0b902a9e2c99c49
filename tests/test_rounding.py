"""Exact ratio rounding against Python fractions, ties included."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.columns import pct, round_ratio, truncating_div


def half_away(x: Fraction, digits: int) -> Fraction:
    scaled = x * 10**digits
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Fraction(whole if scaled >= 0 else -whole, 10**digits)


pairs = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_round_ratio_matches_fractions(spark, rows):
    # ties on purpose: numerators that land exactly on a half at 2 digits
    rows = rows + [(1, 200), (-1, 200), (201, 20000), (5, 8), (-5, 8), (0, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(
        "n", "d",
        round_ratio(F.col("n"), F.col("d"), 2).alias("r"),
        pct(F.col("n"), F.col("d"), 1).alias("p"),
        truncating_div(F.col("n"), F.col("d")).alias("q"),
    ).collect()
    for r in got:
        exact = Fraction(r["n"], r["d"])
        assert Fraction(r["r"]).limit_denominator(1000) == half_away(exact, 2)
        assert Fraction(r["p"]).limit_denominator(1000) == half_away(exact * 100, 1)
        assert r["q"] == int(exact)


def test_zero_denominator_is_null(spark):
    row = spark.createDataFrame([(5, 0)], "n long, d long").select(
        round_ratio(F.col("n"), F.col("d"), 2).alias("r"), truncating_div(F.col("n"), F.col("d")).alias("q")
    ).first()
    assert row["r"] is None and row["q"] is None
