"""Token counts with a tokenizer library, without keeping the tokens.

Texts are cut between words at places where no tokenizer of the byte-level kind
joins both sides, each distinct piece is encoded once for a batch, and only its
length is kept. Pieces go to the library in batches of about equal bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes that go to the library at once.
BATCH_BYTES = 1 << 20
#: Lengths of pieces that a task remembers; it starts anew beyond that.
REMEMBERED = 200_000

_ODD_SPACE = re.compile(r"\s\s")
_SAFE = re.compile(r"(?<=\S)(?= \S)")


def safe_pieces(text: str) -> list[str]:
    """The text cut before each single space between two visible characters."""
    if _ODD_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace():
        return _SAFE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def token_counter(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A column function from text to its number of tokens.

    ``path`` names a byte-level tokenizer file of the tokenizers library. Special
    strings inside a text count as the library's default has it; no special
    tokens are added, nothing is cut off or padded. Null and empty texts have 0.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def lengths(pieces: list[str], tokenizer) -> Iterator[int]:
        start = size = 0
        for at, piece in enumerate(pieces, 1):
            size += len(piece.encode("utf-8", "surrogatepass"))
            if size >= BATCH_BYTES or at == len(pieces):
                yield from map(len, tokenizer.encode_batch_fast(pieces[start:at], add_special_tokens=False))
                start, size = at, 0

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {"": 0}
        for batch in batches:
            out: list[int] = []
            for body in batch:
                pieces = safe_pieces(body.as_py() or "")
                new = list({piece for piece in pieces if piece not in known})
                if new:
                    known.update(zip(new, lengths(new, tokenizer), strict=True))
                out.append(sum(map(known.__getitem__, pieces)))
                if len(known) > REMEMBERED:
                    known = {"": 0}
            yield pa.array(out, pa.int64())

    return count
