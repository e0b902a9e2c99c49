"""``sequenced`` equals row_number/lag windows, also for a very hot group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import sequenced


def test_matches_window_on_skewed_groups(spark):
    rng = random.Random(7)
    # made-up rows: group 1 holds most rows; values include NULLs and equal order keys
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 40), rng.randint(0, 30), i,
             None if rng.random() < 0.1 else rng.randint(0, 100)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, day int, id int, v int").repartition(16)
    order = [F.col("day"), F.col("id")]
    got = sequenced(df, ["g"], order, rank="rn", previous={"v": "prev_v"})
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("*", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_whole_table_ranking(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "score int, id int").repartition(8)
    got = sequenced(df, [], [F.col("score"), F.col("id")], rank="position")
    w = Window.orderBy("score", "id")
    want = df.select("*", F.row_number().over(w).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
