"""Periodic runs, whitening and source mixing, against brute force on made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, queries, whitening
from ledgerlens.llm.periodic_runs import find_runs, periodic_runs


def runs_by_force(words, min_length=12):
    """Stretches of equal words for each distance, smallest distance first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    random = np.random.default_rng(2)
    for _ in range(150):
        texts = []
        for _ in range(random.integers(1, 8)):
            words = random.integers(0, random.integers(1, 5), random.integers(0, 80))
            if len(words) and random.random() < 0.5:
                start = random.integers(0, len(words))
                period = random.integers(1, len(words) - start + 1)
                words = np.concatenate([words[:start], np.resize(words[start : start + period], len(words) - start)])
            texts.append(words)
        text, runs = find_runs(texts)
        for k, words in enumerate(texts):
            assert [tuple(run) for run in runs[text == k].tolist()] == runs_by_force(words.tolist())


def test_runs_of_odd_texts(spark):
    long = " ".join(f"w{k}" for k in range(60_000)) + " a b" * 20_000
    texts = [None, "", " \n ", "la " * 12, "la " * 11, "x  y\n" * 6 + "end", long, "la " * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = docs.select("doc_id", periodic_runs()(F.col("text")).alias("found")).select("doc_id", "found.*").collect()
    by_id = {row["doc_id"]: ([tuple(run) for run in row["runs"]], row["text"]) for row in found}
    assert by_id[0] == by_id[1] == by_id[2] == ([], "")
    assert by_id[3] == by_id[7] == ([(0, 12, 1)], "la")
    assert by_id[4] == ([], " ".join(["la"] * 11))
    assert by_id[5] == ([(0, 12, 2)], "x y end")
    assert by_id[6][0] == [(60_000, 40_000, 2)] and by_id[6][1].endswith("w59999 a b")
    report = {row["doc_id"]: row for row in queries.periodic_run_report(docs).collect()}
    assert (report[6]["n_runs"], report[6]["start"], report[6]["exponent_milli"]) == (1, 60_000, 20_000_000)
    assert report[5]["runs_sha256"] == hashlib.sha256(b"0,12,2\n").hexdigest()
    assert report[0]["start"] is None and report[0]["runs_sha256"] == report[0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert queries.periodic_run_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_equal_numpy(size):
    data = np.random.default_rng(size).normal(size=(300, size)) * np.linspace(1, 9, size)
    matrix = np.cov(data.T, bias=True).reshape(size, size)
    values, vectors = whitening.leading_components(matrix, 8)
    expected, axes = np.linalg.eigh(matrix)
    count = min(8, size)
    assert np.allclose(values, expected[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-10)


def test_equal_eigenvalues_get_vectors_at_right_angles():
    matrix = np.diag([5.0, 5.0, 5.0, 2.0, 2.0, 0.0])
    values, vectors = whitening.leading_components(matrix, 6)
    assert np.allclose(values, [5, 5, 5, 2, 2, 0]) and np.allclose(vectors.T @ vectors, np.eye(6))
    assert np.allclose(matrix @ vectors, vectors * values)


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    data = np.floor(random.normal(size=(400, 10)) @ random.normal(size=(10, 10)) * 300).astype(int) + 100_000
    rows = [(k, row.tolist()) for k, row in enumerate(data)]
    odd = [(900, None), (901, [1] * 9 + [None]), (902, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("whitened", F.lit(1)).repartition(5)
    found = queries.whitened_components(spark, vectors).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 400 * 8 and (found["n"] == 400).all() and found["identity_error"].max() < 1e-9
    assert found["deviation"].tolist()[::8] == ((400 * data - data.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:8], values[::-1][:8] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    columns = "vec_id long, vector array<long>"
    same = queries.whitened_components(spark, spark.createDataFrame([(k, [10**9, 7]) for k in range(3)], columns)).collect()
    assert len(same) == 6 and all(row["whitened"] is None and row["deviation"] == 0 for row in same)
    far = queries.whitened_components(spark, spark.createDataFrame([(1, [0]), (2, [10**10])], columns)).collect()
    assert [row["deviation"] for row in far] == [None, None] and sorted(row["whitened"] for row in far) == pytest.approx([-1, 1])
    for empty in ([], [(1, None)]):
        assert queries.whitened_components(spark, spark.createDataFrame(empty, columns)).count() == 0


def weights(**known):
    return lambda sources: sources.withColumn("weight", F.coalesce(*[F.when(F.col("source") == name, F.lit(w)) for name, w in known.items()], F.lit(1)))


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 100, 2), ("d", 0, 5)], "source string, source_size long, weight int")
    targets = {row["source"]: row["target"] for row in mixing.with_targets(sources, 1.5, 2.0).collect()}
    # 315 words: a stops at 20, b and c share 295 as 1 to 2
    assert targets == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3, "d": 0})
    assert [row["target"] for row in mixing.with_targets(sources, 2.0, 2.0).orderBy("source").collect()] == pytest.approx([20, 200, 200, 0])


def test_mixture_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 50)
    random = np.random.default_rng(4)
    rows = [(k, ["web", "web", "books", None][k % 4], " ".join(f"w{k}_{i}" for i in range(int(random.pareto(1.0) * 20)))) for k in range(800)]
    rows += [(9001, "web", None), (9002, "web", " \t"), (9003, "books", "x\n" * 6000), (rows[5][0], *rows[5][1:]), (None, None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    mix = mixing.mixture(spark, docs, weights(web=2), share=1.3)
    found = mix.toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    for _, own in found.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 0.05 * own["target"].iloc[0] + 1
    again = mixing.mixture(spark, docs.repartition(7), weights(web=2), share=1.3)
    assert again.select("doc_id", "taken").exceptAll(mix.select("doc_id", "taken")).count() == 0
    once = mix.dropDuplicates(["doc_id", "version"]).groupBy("doc_id").agg(F.sum("taken").alias("taken")).where("taken > 0")
    texts = mixing.taken_texts(docs, mix).groupBy("doc_id").agg(F.sum(mixing.n_words("text")).alias("taken"))
    assert texts.exceptAll(once).count() == once.exceptAll(texts).count() == 0
    assert mixing.mixture(spark, docs.limit(0), weights(web=2)).count() == 0
