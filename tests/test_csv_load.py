"""CSV exports with rows that cannot be read, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.sources.schemas import TABLES
from ledgerlens.sources.text import number_rows, typed_from_text
from ledgerlens.warehouse import published, warehouse_for
from tests.builders import write_source

CUSTOMERS = ",".join(TABLES["customers"].column_names)


def customer(key, created="2022-01-01T00:00:00.000000Z", name="Acme", segment="smb"):
    return f"{key},{name},retail,{segment},10.0,,,2022-01-01,,,False,{created},2022-01-01 00:00:00"


def exports(spark, folder, *files):
    """All tables as CSV, the customers as the given files of lines."""
    source = write_source(spark, {"subscriptions": [{"subscription_id": 1, "customer_id": 1, "started_at": dt.date(2024, 1, 5)}]})
    for name in TABLES:
        if name != "customers":
            rows = spark.read.parquet(f"{source}/{name}.parquet").repartition(2)
            rows.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").csv(f"{folder}/{name}.csv")
    (folder / "customers.csv").mkdir(parents=True)
    for k, lines in enumerate(files):
        (folder / "customers.csv" / f"part-{k}.csv").write_text("\n".join([CUSTOMERS, *lines]) + "\n", encoding="utf-8")
    return str(folder)


def counts(df, table="customers"):
    return tuple(df.where(f"table_name = '{table}'").first())[1:]


def test_unreadable_rows_hide_no_other(spark, tmp_path):
    first = [customer(1, created="2022-01-01T00:00:00Zx"), customer(2, name='"two, ""lines""\nof text"'), "3,too,short"]
    second = [customer(1, name=" None "), customer(2), customer(4, segment="huge"), customer(5) + ",too,long", customer("six"), customer(7, name='""')]
    folder = exports(spark, tmp_path / "a", first, second)
    assert counts(jobs.load_csv_exports(spark, folder)) == (9, 2, 3, 4)
    wh = warehouse_for(spark, folder, source_format="csv")
    assert {r.customer_id: r.company_name for r in wh.clean("customers").collect()} == {1: " None ", 2: 'two, "lines"\nof text'}
    # The subscription of customer 1 is no orphan, and an empty name is missing.
    assert wh.clean("subscriptions").count() == 1
    reasons = {(r.record_id, r.reason) for r in jobs.ingest_quarantine(spark, folder, source_format="csv").where("table_name = 'customers'").collect()}
    assert {(2, "duplicate"), (4, "domain"), (7, "not_null")} <= reasons and len(reasons) == 7
    found = {r.source_row: (r.problem, r.record) for r in jobs.unreadable_rows(spark, folder).collect()}
    assert {row: problem for row, (problem, _) in found.items()} == {0: "created_at", 2: "wrong number of fields", 6: "wrong number of fields", 7: "customer_id"}
    assert found[0][1] == first[0] and found[2][1].strip() == "3,too,short" and found[6][1].strip() == second[3]


def test_split_into_files_does_not_matter_and_loading_again_replaces(spark, tmp_path):
    lines = [customer(k % 7, created="no time" if k % 3 == 0 else "2022-01-01T00:00:00Z", name=f"n{k}") for k in range(20)]
    one = exports(spark, tmp_path / "one", lines)
    many = exports(spark, tmp_path / "many", lines[:3], lines[3:4], lines[4:])
    results = [counts(jobs.load_csv_exports(spark, folder)) for folder in (one, many)]
    assert results == [(20, 7, 6, 7)] * 2
    names = [sorted(r.company_name for r in published(spark.newSession(), folder, "customers").collect()) for folder in (one, many)]
    assert names[0] == names[1] == sorted(["n1", "n2", "n4", "n5", "n7", "n10", "n13"])
    (tmp_path / "many" / "customers.csv" / "part-9.csv").write_text(f"{CUSTOMERS}\n{customer(77)}\n")
    assert counts(jobs.load_csv_exports(spark, many)) == (21, 8, 6, 7)
    assert published(spark.newSession(), many, "customers").count() == 8


def test_other_columns_end_the_load(spark, tmp_path):
    folder = exports(spark, tmp_path / "a", [customer(1)])
    swapped = CUSTOMERS.replace("company_name,industry", "industry,company_name")
    (tmp_path / "a" / "customers.csv" / "part-0.csv").write_text(f"{swapped}\n{customer(1)}\n")
    with pytest.raises(Exception, match="(?i)header"):
        jobs.load_csv_exports(spark, folder).collect()


def test_rows_of_a_file_are_numbered_where_they_are(spark, tmp_path):
    for name, first in (("a", 0), ("b", 50)):
        spark.range(first, first + 50, 1, 1).write.parquet(str(tmp_path / "rows" / f"part={name}"))
    rows = spark.read.parquet(str(tmp_path / "rows")).select("id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    numbered = number_rows(rows, "file", "place")
    # Shuffled by file, a large file would be read by one task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in number_rows(rows, "file", "place")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all(r.id == r.source_row for r in numbered.collect())


def test_each_value_is_coerced_once(spark):
    spec = TABLES["products"]
    text = spark.range(1).select(*[F.col("id").cast("string").alias(name) for name in spec.column_names])
    plan = typed_from_text(text, spec)._jdf.queryExecution().optimizedPlan().toString()
    # Products have one column of whole numbers.
    assert plan.count("[+-]?") == 1
