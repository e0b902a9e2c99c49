"""Versions of published tables, on made-up rows."""

import datetime as dt

import pytest
from ledgerlens.publishing import Part, publish, published_row_counts, published_tables, read_version, versions
from ledgerlens.warehouse import published


def test_versions_switch_at_once_and_never_change(spark, tmp_path):
    place = str(tmp_path / "place")
    assert versions(spark, place).count() == published_row_counts(spark, place).count() == 0
    with pytest.raises(LookupError):
        published_tables(spark, place)
    folders = {}
    for n in (1, 2, 4):
        for name in "ab":
            folders[name, n] = (Part(str(tmp_path / f"{name}{n}"), spark.range(n).schema.json()),)
            spark.range(n).write.parquet(folders[name, n][0].path)
    assert publish(spark, place, {name: folders[name, 1] for name in "ab"}) == 1
    opened = read_version(spark, place)
    # A publication that broke off left a folder without a list.
    (tmp_path / "place" / "version=2").mkdir()
    assert published_tables(spark, place)["a"] == folders["a", 1]
    assert publish(spark, place, {name: folders[name, 2] for name in "ab"}) == 3
    assert publish(spark, place, {name: folders[name, 4] for name in "ab"}) == 4
    assert {name: table.count() for name, table in opened.items()} == {"a": 1, "b": 1}
    assert read_version(spark.newSession(), place, 3)["b"].count() == 2
    rows = {tuple(row) for row in published_row_counts(spark.newSession(), place).collect()}
    assert rows == {(version, name, n, version == 4) for version, n in ((1, 1), (3, 2), (4, 4)) for name in "ab"}
    with pytest.raises(LookupError):
        published_tables(spark, place, 2)
