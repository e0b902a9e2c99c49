"""Vector search against every distance, components against a plain search, and empty tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, components, decontamination, language, line_dedup, near_duplicates, substring_dedup, vector_search


def test_search_against_every_distance(spark):
    random_ = np.random.default_rng(1)
    data = random_.normal(size=(600, 24)).round(1)
    data[50:90] = data[49]  # a group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [None] + [1.0] * 23), (704, []), (None, [1.0] * 24), (800, [1.0, 2.0]), (801, [1.0, 3.0])]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, vector array<double>")
    found = vector_search.search(table.where("vec_id % 50 = 0"), table, k=7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == {*range(0, 600, 50), 800} and got[800] == [(1.0, 801)]
    hits = 0
    for query in range(0, 600, 50):
        far = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(far.tolist()) if i != query)[:7]
        hits += len(set(best) & set(got[query]))
    assert hits >= 0.95 * 7 * 12
    assert [i for _, i in got[50]] == [49, 51, 52, 53, 54, 55, 56]


def test_components(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 140)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in root.items() if n != r}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert language.learn_profiles(docs) == {}
    for df in (
        line_dedup.without_repeated_lines(docs),
        substring_dedup.without_repeated_passages(spark, docs),
        near_duplicates.one_of_each(spark, docs),
        decontamination.decontaminated(docs, bench),
        vector_search.search(vectors, vectors),
        docs.select(language.identifier({})(F.col("text")).alias("x")),
    ):
        assert df.collect() == []
    assert byte_pairs.PATTERN
