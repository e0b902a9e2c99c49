"""Text operators on empty tables, repeated rows, ties and long texts, and language identification against plain Python. All texts are made up."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, language, quality, substring_dedup, token_counts, toxicity


def grams(text):
    """Letters, pairs and triples of a text; anything between words is one space, which is only ever the first or last of an n-gram."""
    line = " " + re.sub(r"[^a-z]+", " ", text.lower()).strip() + " "
    found = Counter()
    for n in (1, 2, 3):
        for k in range(len(line) - n + 1):
            gram = line[k : k + n]
            if gram != " " and gram[1:-1] != " ":
                found[gram] += 1
    return found


def ranked(counts, size):
    code = lambda gram: sum(ord(c) << 21 * (len(gram) - 1 - k) for k, c in enumerate(gram))
    return sorted(counts, key=lambda gram: (-counts[gram], code(gram)))[:size]


def test_language_against_plain_python(spark):
    rnd = random.Random(11)
    letters = {"xx": "aaeiklmnt", "yy": "bdgrsttuz", "zz": "aeirstuvw"}
    text = lambda name: " ".join("".join(rnd.choices(letters[name], k=rnd.randint(1, 6))) for _ in range(rnd.randint(1, 25)))
    rows = [(i, name, text(name)) for i in range(40) for name in letters]
    # Repeated rows count as often as they occur.
    rows += rows[:30]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    size = 60
    profiles = {name: ranked(sum((grams(body) for _, lang, body in rows if lang == name), Counter()), size) for name in sorted(letters)}

    def nearest(body):
        own = ranked(grams(body), size)
        off = {name: sum(abs(profile.index(gram) - k) if gram in profile else size for k, gram in enumerate(own)) for name, profile in profiles.items()}
        best = min(off, key=lambda name: (off[name], name))
        return best, 1 - off[best] / (size * len(own))

    identify = language.identifier(language.learn_profiles(docs, size=size), size)
    for row in docs.select("text", identify(F.col("text")).alias("found")).collect():
        name, score = nearest(row.text)
        assert row.found.lang == name and row.found.score == pytest.approx(score)


def test_equally_near_languages_go_by_name(spark):
    docs = spark.createDataFrame([(lang, "kala muna") for lang in ("yy", "xx", "yy", "xx")], "lang string, text string")
    found = docs.select(language.identifier(language.learn_profiles(docs))(F.col("text")).alias("found")).select("found.lang").distinct().collect()
    assert [row.lang for row in found] == ["xx"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_no_rows_in_no_rows_out(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    encode, decode = byte_pairs.byte_bpe(spark, tokenizer("byte_bpe_multi_50k.tiktoken"))
    net = toxicity.fit(*toxicity.training_sample(docs, labels))
    model = quality.fit(docs.select(quality.statistics("text").alias("stats"), F.lit(1).alias("label"), F.lit(True).alias("calibrate")))
    for column in (
        decode(encode(F.col("text"))),
        token_counts.token_counter(spark, tokenizer("byte_bpe_50k.json"))(F.col("text")),
        toxicity.scored(F.col("text"), net),
        quality.scored(quality.statistics("text"), model),
    ):
        assert docs.select(column.alias("x")).collect() == []


def test_long_texts_keep_their_tokens(spark):
    import tiktoken
    from tokenizers import Tokenizer

    rnd = random.Random(12)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 9))) for _ in range(500)]
    texts = [" ".join(rnd.choices(words, k=60_000)), "x" * 5_000, "\n ".join(rnd.choices(words, k=20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_vocabulary(path).ranks, special_tokens={})
    other = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encode, _ = byte_pairs.byte_bpe(spark, path)
    count = token_counts.token_counter(spark, tokenizer("byte_bpe_50k.json"))
    for text, row in zip(texts, docs.select("doc_id", encode(F.col("text")).alias("ids"), count(F.col("text")).alias("n")).orderBy("doc_id").collect(), strict=True):
        assert row.ids == library.encode_ordinary(text)
        assert row.n == len(other.encode(text, add_special_tokens=False))


def test_a_passage_deep_in_a_long_text(spark):
    rnd = random.Random(13)
    many = lambda n: [str(rnd.randrange(10**9)) for _ in range(n)]
    shared, long = many(50), many(120_000)
    texts = [" ".join(many(7) + shared), " ".join(long[:100_003] + shared + long[100_003:]), " ".join(shared[1:] + many(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_words, row.n_removed, row.text) for row in substring_dedup.without_repeated_passages(spark, docs).collect()}
    assert found == {0: (57, 0, texts[0]), 1: (120_050, 50, " ".join(long)), 2: (109, 0, texts[2])}
