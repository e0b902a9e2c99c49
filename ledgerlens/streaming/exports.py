"""Where a stream over an export keeps its results and its progress."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F


def stream_folder(wh, table: str, stream: str) -> str:
    """The folder of ``stream`` over the export ``table``: the same for every session.

    An export whose oldest file was replaced is another export and starts afresh.
    """
    oldest = wh.raw(table).agg(F.min("_metadata.file_modification_time").cast("string")).first()[0]
    name = hashlib.sha256(f"{wh.source_dir} {oldest}".encode()).hexdigest()[:16]
    return f"{wh.store_dir}/streams/{stream}/{name}"


def stream_path(wh, table: str) -> str:
    """The export as a stream source takes it: a one-character class makes the path a glob, which may be a file as well as a folder."""
    return f"{wh.source_dir}/[{table[0]}]{table[1:]}.parquet"
