"""Text operators on small made-up rows, against brute-force versions and the tokenizer libraries."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import byte_pairs, decontamination, language, line_dedup, near_duplicates, quality, substring_dedup, token_counts, toxicity

TEXT = "doc_id long, text string, row string, found string, version int"


def made(spark, texts, ids=None):
    """Documents with extra columns named like some that the operators use inside."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, text, "r", "f", 1) for i, text in zip(ids, texts, strict=True)], TEXT)


def word(rnd):
    return "".join(rnd.choice("abcdeé") for _ in range(3))


def test_language_profiles(spark):
    rnd = random.Random(1)
    say = {"xx": ["kala", "muna", "toki"], "yy": ["brst", "grft", "schm"]}
    rows = [(i, lang, " ".join(rnd.choices(say[lang], k=30))) for i in range(40) for lang in say]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (99, None, "toki"), (98, "zz", None)], "doc_id long, lang string, text string"))
    assert sorted(profiles) == ["xx", "yy"]
    texts = ["toki muna", "GRFT brst!", None, "", "12 %", "中文", "muna " * 50_000]
    found = made(spark, texts).select("doc_id", language.identifier(profiles)(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [r.found.lang for r in found] == ["xx", "yy", "und", "und", "und", "xx", "xx"]
    assert found[5].found.score == 0 and all(0 <= r.found.score <= 1 for r in found)
    assert made(spark, ["toki"]).select(language.identifier({})(F.col("text")).alias("f")).first().f.lang == "und"


def test_texts_in_no_known_language_go(spark):
    rnd = random.Random(7)
    say = {"xx": ["kala", "muna", "toki", "pona"], "yy": ["brst", "grft", "schm", "zwlf"]}
    rows = [(i, lang, " ".join(rnd.choices(say[lang], k=30))) for i, lang in enumerate(["xx", "yy"] * 40)]
    # Made-up texts: the first two share single letters with the languages, the last two are short but in one.
    rows += [(100, None, "vexo dujiva hequo wixa dove"), (101, None, "qtdxj wvtqn djrvx"), (102, None, "123"), (103, None, "toki"), (104, None, "grft schm")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {*range(80), 103, 104}


def without_lines(docs, size, words=50):
    seen, out = set(), []
    for i, text in sorted(docs):
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines)):
            for n in range(1, min(size, len(lines) - k) + 1):
                window = tuple(lines[k : k + n])
                counts = n in (size, len(lines)) or len(" ".join(window).split()) >= words
                if counts and any(window) and window in seen:
                    gone |= set(range(k, k + n))
                seen.add(window)
        out.append((i, None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone)))
    return out


@pytest.mark.parametrize("size", [1, 3])
def test_repeated_lines(spark, size):
    rnd = random.Random(2)
    texts = [None, "", *["\n".join(rnd.choice(["a", "b", "c", "", "dd"]) for _ in range(rnd.randint(1, 14))) for _ in range(60)]]
    found = line_dedup.without_repeated_lines(made(spark, texts), size).select("row.doc_id", "text", "n_removed", "row.found")
    assert sorted(tuple(r)[:3] for r in found.collect()) == without_lines(list(enumerate(texts)), size)


def test_repeated_lines_with_many_words(spark):
    rnd = random.Random(6)
    lines = ["", *[" ".join(word(rnd) for _ in range(rnd.randint(1, 7))) for _ in range(40)]]
    texts = ["\n".join(rnd.choices(lines, k=rnd.choice([1, 2, 3, 6, 12]))) for _ in range(80)]
    found = line_dedup.without_repeated_lines(made(spark, texts), 3, 6).select("row.doc_id", "text", "n_removed")
    assert sorted(tuple(r) for r in found.collect()) == without_lines(list(enumerate(texts)), 3, 6)


def test_a_long_line_and_a_short_text_are_repeats(spark):
    passage = " ".join(["word"] * 50)
    docs = made(spark, [f"one\n{passage}\ntwo\nthree", f"four\n{passage}\ntwo\nfive", "two", "six\nseven", "six\nseven", "six\neight"])
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).select("row.doc_id", "text").collect()}
    assert kept == {0: f"one\n{passage}\ntwo\nthree", 1: "four\nfive", 2: "", 3: "six\nseven", 4: "", 5: "six\neight"}


def test_repeated_rows_without_id_keep_their_lines(spark):
    docs = made(spark, ["a\nb\nc"] * 3, [None, None, 5])
    assert sorted(r.n_removed for r in line_dedup.without_repeated_lines(docs).collect()) == [0, 0, 3]


def test_automaton_against_every_window():
    rnd = random.Random(3)
    for _ in range(1500):
        letters = [b"a", b"b", b"c"][: rnd.choice([2, 3])]
        items = [(str(i), rnd.choices(letters, k=rnd.choice([0, 1, 2, 3, 5, 8, 12]))) for i in range(rnd.randint(0, 4))]
        doc, window = rnd.choices([*letters, b"z"], k=rnd.randint(0, 30)), rnd.choice([2, 4, 5])
        hit, names = set(), set()
        for name, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                for j in range(len(doc) - size + 1):
                    if doc[j : j + size] == words[i : i + size]:
                        hit |= set(range(j, j + size))
                        names.add(name)
        n, runs, found = decontamination.Automaton(items, window).matches(iter([doc[:7], doc[7:]]))
        assert (n, {k for first, end in runs for k in range(first, end)}, found) == (len(doc), hit, names)


def decontaminated_words(runs):
    return sum(run[1] - run[0] for run in runs)


@pytest.mark.parametrize("words_per_part", [1_000_000, 2])
def test_decontaminated(spark, words_per_part):
    item = "One two, three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (3, item), (None, "seven eight")], "item_id long, text string")
    docs = made(spark, [f"so it began: {item.upper()}! and then much more was said about it all in the end", item, "a TINY\nitem in many other words", None, "", "clean text"])
    found = decontamination.contamination(docs, bench, words_per_part=words_per_part).orderBy("row.doc_id").collect()
    assert [sorted(r.found["items"]) for r in found] == [["1", "3"], ["1", "3"], ["2"], [], [], []]
    assert [(r.found["n_words"], decontaminated_words(r.found["runs"])) for r in found] == [(26, 11), (11, 11), (7, 2), (0, 0), (0, 0), (2, 0)]
    kept = {r.doc_id: r.text for r in decontamination.decontaminated(docs, bench).collect()}
    assert kept == {0: "so it began: ! and then much more was said about it all in the end", 2: "a  in many other words", 3: None, 4: "", 5: "clean text"}


def jaccard_classes(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(texts))), [set() for _ in texts]
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
                if texts[a] != texts[b]:
                    links[a].add(texts[b])
                    links[b].add(texts[a])
    return [(i, root[i], len(links[i])) for i in range(len(texts))]


@pytest.mark.parametrize("block", [512, 15])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rnd = random.Random(4)
    base = [[word(rnd) for _ in range(rnd.choice([3, 5, 20, 100, 150]))] for _ in range(12)]
    texts = [None, "", " "]
    for _ in range(200):
        own = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 5])):
            own[rnd.randrange(len(own))] = word(rnd)
        texts.append(" ".join(own))
    docs = made(spark, texts)
    found = near_duplicates.near_duplicate_classes(spark, docs).select("doc_id", "class_id", "n_links").orderBy("doc_id").collect()
    expected = jaccard_classes(texts)
    assert [tuple(r) for r in found] == expected
    if block == 512:
        twice = docs.union(docs.where("doc_id > 2"))
        assert sorted(r.doc_id for r in near_duplicates.one_of_each(spark, twice).collect()) == sorted({root for _, root, _ in expected})


def test_repeated_passages(spark):
    rnd = random.Random(5)
    passages = [[word(rnd) for _ in range(rnd.choice([49, 50, 51, 60, 120]))] for _ in range(8)]
    ids, texts = [], []
    for i in range(90):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += [word(rnd) for _ in range(rnd.randint(0, 40))] + (rnd.choice(passages) if rnd.random() < 0.6 else [])
        ids.append(rnd.choice([i, i, i, None, 3]))
        texts.append(None if i == 7 else rnd.choice([" ", "\n", " \t"]).join(words))
    ids, texts = ids + ids[:5] + [1000], texts + texts[:5] + [texts[40]]
    first, expected = {}, []
    split = [(i, (text or "").split()) for i, text in zip(ids, texts, strict=True)]
    for i, words in split:
        for k in range(len(words) - 49 if i is not None else 0):
            first[tuple(words[k : k + 50])] = min(first.get(tuple(words[k : k + 50]), i), i)
    for i, words in split:
        gone = {k + j for k in range(len(words) - 49) if i is not None and first[tuple(words[k : k + 50])] < i for j in range(50)}
        expected.append((str(i), len(words), len(gone), " ".join(x for k, x in enumerate(words) if k not in gone)))
    found = substring_dedup.without_repeated_passages(spark, made(spark, texts, ids)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == sorted(expected)


ODD = ["", " ", "a  b", "a <|endoftext|> b<|endoftext|>  c", "x \n y", "\n\na b ", "it's  don't 12 34!! ??", "é ß 中文 🙂́", "\x1c a\x85b　x", "ab" * 700]


def odd_texts(n):
    rnd = random.Random(6)
    parts = ["the", "a", " ", "  ", "\n", "é", "12", "²", "'s", "!", " ", "\x1c", "\t", "\x85", "中", "🙂", "<|endoftext|>"]
    return [*ODD, *["".join(rnd.choices(parts, k=25)) for _ in range(n)]]


def test_byte_pairs_against_library(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_vocabulary(path).ranks, special_tokens={})
    texts = [None, *odd_texts(500)]
    encode, decode = byte_pairs.byte_bpe(spark, path)
    found = made(spark, texts).select("doc_id", encode(F.col("text")).alias("ids")).select("doc_id", "ids", decode(F.col("ids")).alias("data")).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert row.ids == library.encode_ordinary(text or "") and bytes(row.data) == (text or "").encode()


def test_token_counts_against_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), [None, *odd_texts(500)]
    found = made(spark, texts).select("doc_id", token_counts.token_counter(spark, path)(F.col("text")).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in found] == [len(library.encode(text or "", add_special_tokens=False)) for text in texts]


def test_quality_learns_and_takes_odd_texts(spark):
    rnd = random.Random(7)
    good = lambda: " ".join(word(rnd) for _ in range(60)) + "."
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").select("doc_id", quality.statistics("text").alias("stats"), "label")
    model = quality.fit(docs.where("doc_id >= 200").select("stats", "label", (F.col("doc_id") % 5 == 0).alias("calibrate")))
    held = docs.where("doc_id < 200").select(quality.scored(F.col("stats"), model).alias("score"), "label").collect()
    assert sum((r.score >= 0.5) == r.label for r in held) > 195
    odd = made(spark, [None, "", " ", "x", "\n\n", "y" * 300_000]).select(quality.scored(quality.statistics("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    nothing = quality.fit(docs.where("false").select("stats", "label", F.lit(True).alias("calibrate")))
    assert {r.s for r in docs.limit(3).select(quality.scored(F.col("stats"), nothing).alias("s")).collect()} == {0.5}


def test_toxicity_finds_marked_words(spark):
    rnd = random.Random(8)
    common = [word(rnd) for _ in range(80)]

    def text(bad):
        words = rnd.choices(common, k=rnd.randint(5, 150))
        if bad:
            words[rnd.randrange(len(words))] = rnd.choice(["zonk", "grub"])  # made-up insults
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 700], "doc_id long, label int")
    net = toxicity.fit(*toxicity.training_sample(docs, labels))
    held = docs.where("doc_id >= 700").select("doc_id", toxicity.scored(F.col("text"), net).alias("score")).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in held) >= 190
    odd = made(spark, [None, "", "x", "zonk " * 40_000]).select(toxicity.scored(F.col("text"), net).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0] == odd[1]
