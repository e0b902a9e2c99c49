"""The corpus pipeline from documents to tokens, on made-up rows."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import byte_pairs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd, words=12):
    return " ".join("".join(rnd.choices("aeioklmnprst", k=rnd.randint(2, 8))) for _ in range(words))


def written(spark, folder, texts, items=()):
    rows = [(k, text, "xx", "web", len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def copies(rnd, lines, edited):
    """A text of many lines, then copies of it that each have one other line."""
    text = [sentence(rnd) for _ in range(lines)]
    return ["\n".join(text)] + ["\n".join([*text[:k], sentence(rnd), *text[k + 1 :]]) for k in edited]


def test_near_copies_leave_one_document(spark, tmp_path):
    rnd = random.Random(1)
    group = copies(rnd, 30, [3, 9, 15, 21, 29])
    folder = written(spark, tmp_path, dict(enumerate([*group, sentence(rnd, 80)])))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert left.count() == 7 and left.columns == docs.columns
    kept = corpus_pipeline.drop_near_duplicates(spark, left, folder)
    assert {row["doc_id"]: row["text"] for row in kept.collect()} == {0: group[0], 6: docs.where("doc_id = 6").first()["text"]}
    # Documents that did not come from the folder are compared as they are.
    others = docs.select("doc_id", F.concat(F.lit("other words "), F.col("doc_id").cast("string")).alias("text"), "lang", "source", "n_chars")
    assert corpus_pipeline.drop_near_duplicates(spark, others, folder).count() == 7


def test_run(spark, tmp_path):
    rnd = random.Random(2)
    item, passage = sentence(rnd, 15), "\n".join(sentence(rnd) for _ in range(5))
    clean = {k: sentence(rnd, 60) for k in range(100, 160)}
    opening, ending = sentence(rnd, 70), sentence(rnd, 70)
    texts = clean | dict(enumerate(copies(rnd, 20, [2, 18]))) | {
        10: f"{opening}\n{passage}",
        11: f"{ending}\n{passage}",
        12: f"{opening[::-1]} {item} {ending[::-1]}",
        13: clean[100],
        14: None,
        15: "12 34",
        16: "",
    }
    found = corpus_pipeline.run(spark, written(spark, tmp_path, texts, [item]))
    _, decode = byte_pairs.byte_bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    kept = {row["doc_id"]: bytes(row["data"]).decode() for row in found.select("doc_id", decode(F.col("ids")).alias("data")).collect()}
    expected = clean | {0: texts[0], 10: texts[10], 11: ending, 12: f"{opening[::-1]}  {ending[::-1]}", 13: clean[100]}
    del expected[100]
    assert kept == expected
