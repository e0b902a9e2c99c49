"""Text forms of the exports coerce to the declared types (made-up values)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.text import coerce

CASES = [
    (T.LongType(), "8523395302416789214.0", 8523395302416789214),
    (T.LongType(), "8523395302416789214", 8523395302416789214),
    (T.IntegerType(), "25.0", 25),
    (T.IntegerType(), "25.5", None),
    (T.IntegerType(), "NaN", None),
    (T.IntegerType(), "", None),
    (T.ShortType(), "3", 3),
    (T.BooleanType(), "True", True),
    (T.BooleanType(), "False", False),
    (T.BooleanType(), "", None),
    (T.DateType(), "2024-01-05", dt.date(2024, 1, 5)),
    (T.DateType(), "2024-01-05T13:00:00", dt.date(2024, 1, 5)),
    (T.DateType(), "NaT", None),
    (T.TimestampType(), "2024-01-05T07:08:09.123456Z", dt.datetime(2024, 1, 5, 7, 8, 9, 123456)),
    (T.TimestampType(), "2024-01-05 07:08:09.123456Z", dt.datetime(2024, 1, 5, 7, 8, 9, 123456)),
    (T.TimestampType(), "2024-01-05T07:08:09", dt.datetime(2024, 1, 5, 7, 8, 9)),
    (T.TimestampType(), "2024-01-05 07:08:09", dt.datetime(2024, 1, 5, 7, 8, 9)),
    (T.TimestampType(), "NaT", None),
    (T.DecimalType(10, 2), "12.30", Decimal("12.30")),
    (T.IntegerType(), "25.0000001", None),
    (T.IntegerType(), "1e3", None),
    (T.ShortType(), "40000", None),
    (T.DateType(), "2024-01-05x", None),
    (T.DateType(), "2024", None),
    (T.DateType(), "2024-02-30", None),
    (T.DateType(), "2024-01-05 later", None),
    (T.TimestampType(), "2024-01-05T07:08:09.123456Zx", None),
    (T.TimestampType(), "2024", None),
    (T.TimestampType(), "2024-01-05T09:08:09+02:00", dt.datetime(2024, 1, 5, 7, 8, 9)),
    (T.DecimalType(10, 2), "12.345", None),
    (T.DecimalType(10, 2), "12.3400", Decimal("12.34")),
    (T.DecimalType(10, 2), "-7", Decimal("-7.00")),
    (T.StringType(), "  Enterprise ", "  Enterprise "),
    (T.StringType(), "", None),
    (T.StringType(), "None", "None"),
    (T.StringType(), "nan", "nan"),
]


def test_coerce_cases(spark):
    rows = [(str(i), text) for i, (_, text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i string, v string")
    got = {}
    for i, (dtype, _, _) in enumerate(CASES):
        value = df.where(F.col("i") == str(i)).select(coerce(F.col("v"), dtype).alias("x")).first()["x"]
        got[i] = value
    for i, (dtype, text, expected) in enumerate(CASES):
        assert got[i] == expected, (dtype, text, got[i])


def test_csv_reader_splits_when_records_are_single_lines(spark, tmp_path):
    from ledgerlens.sources.schemas import PLANS
    from ledgerlens.sources.text import read_csv_export

    # made-up plan rows in the export's text forms
    path = tmp_path / "plans.csv"
    path.write_text(
        "plan_id,product_id,plan_name,billing_interval,price_cents,max_seats,is_active,created_at\n"
        "1,1,starter,monthly,900,5.0,True,2022-01-01T00:00:00.000000Z\n"
        "2,1,\"team, annual\",annual,9000,,False,2022-01-02T00:00:00.000000Z\n"
    )
    rows = read_csv_export(spark, str(path), PLANS, multiline=False, with_position=False).collect()
    assert [(r["plan_id"], r["plan_name"], r["max_seats"], r["is_active"]) for r in rows] == [
        (1, "starter", 5, True),
        (2, "team, annual", None, False),
    ]
