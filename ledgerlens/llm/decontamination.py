"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words that occurs in a test item. Training
documents stream through it word by word; after each word it knows the longest
run ending there that some item contains. Where that run reaches ``window``
words (or covers a whole item that is shorter), the words are marked.

Words are runs of letters A-Z, digits and non-ASCII characters, compared
without the case of A-Z.

A large benchmark is dealt into parts with an automaton each. They are taken one
after the other, so neither the driver nor a task ever holds more than one part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerlens.llm.common import stored

WINDOW = 10
#: Items go into one automaton up to about this many words (some 100 MB in each task); more items make more automata.
WORDS_PER_AUTOMATON = 200_000
#: Documents are read in slices of about this many characters, so that memory stays bounded.
SLICE = 1 << 20

_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_BREAK = re.compile("[^0-9A-Za-z\u0080-\U0010ffff]")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def slices(text: str) -> Iterator[str]:
    """The text in pieces that end between words."""
    start = 0
    while len(text) - start > SLICE:
        cut = _BREAK.search(text, start + SLICE)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


class Automaton:
    """Suffix automaton over the words of all items.

    State 0 is the empty run. ``alarm[s]`` is the least matched length at which
    state ``s`` means a hit.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for name, words in items:
            self._note(name, words)
        never = 1 << 60
        self.alarm = [never] * len(self.length)
        for state in sorted(range(len(self.length)), key=self.length.__getitem__):
            above = self.link[state]
            if above >= 0 and (above in self.whole or self.alarm[above] < never):
                self.alarm[state] = 0
            elif state in self.whole:
                self.alarm[state] = self.length[state]
            elif self.length[state] >= window:
                self.alarm[state] = window

    def _add(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly ``state`` plus ``word``, taken out of a longer one if need be."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _note(self, name: str | None, words: list[bytes]) -> None:
        """Record which items each window belongs to."""
        state = 0
        for place, word in enumerate(words, 1):
            state = self.step[state][word]
            if place >= self.window:
                self.items.setdefault(self._window_state(state), set()).add(name)
        if len(words) < self.window:
            self.whole.setdefault(state, set()).add(name)

    def matches(self, pieces: Iterator[list[bytes]]) -> tuple[int, list[list[int]], set[str | None]]:
        """Words read, the runs of marked words as [first, end), and the items found."""
        step, link, length, alarm = self.step, self.link, self.length, self.alarm
        runs: list[list[int]] = []
        found: set[str | None] = set()
        state = matched = place = 0
        for words in pieces:
            for place, word in enumerate(words, place + 1):
                after = step[state].get(word)
                while after is None and state:
                    state = link[state]
                    matched = length[state]
                    after = step[state].get(word)
                if after is None:
                    continue
                state = after
                matched += 1
                if matched >= alarm[state]:
                    covered = self._hits(state, matched, found)
                    if covered:
                        first = place - covered
                        while runs and runs[-1][0] >= first:
                            runs.pop()
                        if runs and runs[-1][1] >= first:
                            runs[-1][1] = place
                        else:
                            runs.append([first, place])
        return place, runs, found

    def _hits(self, state: int, matched: int, found: set[str | None]) -> int:
        """Add the items whose windows end here; the length of the longest such window."""
        covered = 0
        if matched >= self.window:
            found |= self.items[self._window_state(state)]
            covered = self.window
        while state > 0:
            if state in self.whole and matched >= self.length[state]:
                found |= self.whole[state]
                covered = max(covered, self.length[state])
            state = self.link[state]
            matched = self.length[state]
        return covered


def benchmark_parts(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", words_per_part: int = WORDS_PER_AUTOMATON) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items with their words, in parts small enough for one automaton each; a part is read when it is asked for."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + size // (6 * words_per_part)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        yield [(row["item"], words_of(row["text"])) for row in rows.collect()]


def with_places(body: str, runs: list[list[int]]) -> list[list[int]]:
    """The runs as [first word, end word, first character, end character]."""
    out, left = [], iter(runs)
    first, end = next(left, (-1, -1))
    for place, word in enumerate(_WORD.finditer(body) if runs else ()):
        if place == first:
            start = word.start()
        if place == end - 1:
            out.append([first, end, start, word.end()])
            first, end = next(left, (-1, -1))
            if end < 0:
                break
    return out


def marked(text: Column, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> Column:
    """struct(n_words, runs, items) for a text against the items of one part.

    ``runs`` are the marked stretches in order, each as [first word, end word,
    first character, end character], where the ends are not part of it;
    ``items`` the ids of the items with a window in the text, without repeats.
    Items without an id mark words but are not listed. A null text has no words.
    """
    sent = items

    @F.arrow_udf("struct<n_words:bigint,runs:array<array<int>>,items:array<string>>")
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(sent, window)
        for batch in batches:
            found = []
            for value in batch:
                body = value.as_py() or ""
                n, runs, names = automaton.matches(map(words_of, slices(body)))
                found.append((n, with_places(body, runs), names))
            yield pa.StructArray.from_arrays(
                [
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([runs for _, runs, _ in found], pa.list_(pa.list_(pa.int32()))),
                    pa.array([sorted(names - {None}) for _, _, names in found], pa.list_(pa.string())),
                ],
                ["n_words", "runs", "items"],
            )

    # Not to be planned twice, once for a filter and once for the result.
    return mark.asNondeterministic()(text)


@F.arrow_udf(ArrayType(ArrayType(IntegerType())))
def merged(runs: pa.Array) -> pa.Array:
    """Sorted stretches without overlaps."""
    out = []
    for own in runs.to_pylist():
        joined: list[list[int]] = []
        for run in sorted(own or []):
            if joined and joined[-1][1] >= run[0]:
                joined[-1][1::2] = max(joined[-1][1::2], run[1::2])
            else:
                joined.append(run)
        out.append(joined)
    return pa.array(out, pa.list_(pa.list_(pa.int32())))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, words_per_part: int = WORDS_PER_AUTOMATON) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, and ``found``: struct(n_words, runs, items) of its text against the whole benchmark (see ``marked``)."""
    parts = benchmark_parts(benchmark, words_per_part=words_per_part)
    first, second = next(parts), next(parts, None)
    if second is None:
        return docs.select(F.struct("*").alias("row"), marked(docs[text], first, window).alias("found"))
    # What a part finds depends on the text alone, and few texts have anything of it.
    texts = docs.where(F.length(text) > 0).select(F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    hits = None
    for part in chain((first, second), parts):
        found = texts.select("version", marked(texts["text"], part, window).alias("found")).where(F.size("found.runs") > 0)
        own = stored(docs.sparkSession, found.dropDuplicates(["version"]))
        hits = own if hits is None else hits.union(own)
    runs, items = F.flatten(F.collect_list("found.runs")), F.flatten(F.collect_list("found.items"))
    of_text = hits.groupBy("version").agg(runs.alias("runs"), F.array_distinct(items).alias("items")).select("version", merged("runs").alias("runs"), "items")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("version"), F.coalesce(F.regexp_count(text, F.lit(_WORD.pattern)), F.lit(0)).cast("bigint").alias("n_words"))
    none = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
    return rows.join(of_text, "version", "left").select("row", F.struct("n_words", none("runs", "array<array<int>>"), none("items", "array<string>")).alias("found"))


def n_marked(runs: Column) -> Column:
    """Words inside marked stretches."""
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda total, run: total + run[1] - run[0])


def without_runs(text: Column, runs: Column) -> Column:
    """The text without its marked stretches; what is outside them stays as it is."""
    starts = F.array_prepend(F.transform(runs, lambda run: run[3]), F.lit(0))
    ends = F.array_append(F.transform(runs, lambda run: run[2]), F.length(text))
    return F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start)), "")


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Marked stretches are cut from the text. A document of which more than
    ``max_coverage`` of the words is marked goes as a whole. All other
    documents, also those without text, and all other columns stay as they are.
    """
    row = contamination(docs, benchmark, text, window)
    kept = row.where(n_marked(F.col("found.runs")) <= max_coverage * F.col("found.n_words"))
    clean = F.when(F.size("found.runs") > 0, without_runs(F.col("row")[text], F.col("found.runs"))).otherwise(F.col("row")[text])
    return kept.select(*[(clean if name == text else F.col("row")[name]).alias(name) for name in docs.columns])
