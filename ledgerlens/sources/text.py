"""Raw tables that arrive as text: CSV exports and all-string columns.

The billing exports write values in fixed text forms: booleans ``True`` /
``False``; dates ``2024-01-05`` (sometimes with a time part, which is dropped);
timestamps ``2024-01-05T07:08:09.123456Z`` in UTC, also with a space for ``T``
or without the ``Z``; an empty field, ``NaN`` or ``NaT`` for a missing value;
and integers of a column that holds missing values written as floats
(``25.0``). ``typed_from_text`` turns such columns into the declared schema
with Spark expressions only (no Python per row), so the coercion runs inside
the scan's generated code.

Integers are parsed through a 38-digit decimal, never through a double, so a
64-bit key such as 8523395302416789214 survives ``8523395302416789214.0``.
Text columns keep their spaces and case. A value must have its form from end to
end: ``2024-01-05x`` is no date, ``25.5`` no integer and ``1.234`` no amount
with two digits. A row with such a value, or with too few or too many fields, is
unreadable; it is kept with its text and what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import TableSpec

#: Row position over all files of an export; what makes a row unreadable (null if nothing), and such a row's text.
SOURCE_ROW = "source_row"
UNREADABLE = "_unreadable"
RECORD = "_record"
WRONG_FIELDS = "wrong number of fields"
MALFORMED = "_malformed"
FIELDS = "_fields"
#: Forms of a missing value in all-text tables; in CSV exports only an empty field is one.
MISSING = ("", "NaN", "NaT")
CSV_MISSING = ("",)
DAY = r"\d{4}-\d\d-\d\d"
CLOCK = r"\d\d:\d\d(:\d\d(\.\d{1,9})?)?"
ZONE = r"(Z|[+-]\d\d:?\d\d)"
TRUE_WORDS = ("true", "t", "1", "yes")
FALSE_WORDS = ("false", "f", "0", "no")


def _text(c: Column, missing: tuple[str, ...]) -> Column:
    return F.when(c.isin(*missing), F.lit(None).cast("string")).otherwise(c)


def coerce(c: Column, dtype: T.DataType, missing: tuple[str, ...] = MISSING) -> Column:
    """One text column to ``dtype`` (NULL for missing or unreadable values)."""
    if isinstance(dtype, T.StringType):
        return _text(c, missing)
    # No form of a missing value has the form of one of these types.
    s = F.trim(c)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(s)
        return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(s.rlike(r"^[+-]?\d+(\.0*)?$"), F.substring_index(s, ".", 1)).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(s.rlike(rf"^[+-]?\d+(\.\d{{0,{dtype.scale}}}0*)?$"), s).try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.when(s.rlike(rf"^{DAY}([T ]{CLOCK}{ZONE}?)?$"), F.substring(s, 1, 10)).try_cast(T.DateType())
    if isinstance(dtype, T.TimestampType):
        zoned = F.when(s.rlike(rf"^{DAY}[T ]{CLOCK}{ZONE}$"), s).when(s.rlike(rf"^{DAY}[T ]{CLOCK}$"), F.concat(s, F.lit("Z")))
        return zoned.when(s.rlike(rf"^{DAY}$"), F.concat(s, F.lit("T00:00:00Z"))).try_cast(T.TimestampType())
    return F.trim(_text(c, missing)).try_cast(dtype)


def typed_from_text(
    df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = (), missing: tuple[str, ...] = MISSING
) -> DataFrame:
    """The text columns of ``df`` coerced to the table's schema (plus ``keep`` columns).

    ``_unreadable`` names the columns of a row whose value is there but does not
    fit its type; it is null for other rows.
    """
    # Each value is coerced in a step of its own, so that the check for lost values does not do it again.
    coerced = df.select("*", *[coerce(F.col(c.name), c.dtype, missing).alias(f"_typed_{c.name}") for c in spec.columns])
    lost = [
        F.when(_text(F.col(c.name), missing).isNotNull() & F.col(f"_typed_{c.name}").isNull(), F.lit(c.name))
        for c in spec.columns
        if not isinstance(c.dtype, T.StringType)
    ]
    cols = [F.col(f"_typed_{c.name}").alias(c.name) for c in spec.columns]
    return coerced.select(*cols, F.nullif(F.concat_ws(", ", *lost), F.lit("")).alias(UNREADABLE), *keep)


def number_rows(rows: DataFrame, file: str, place: str) -> DataFrame:
    """Add ``source_row``: the row's 0-based position with files by name and rows by ``place`` (without gaps in a file).

    The offsets, one row for each file, are broadcast: shuffled by file, all rows of a large file would meet in one task.
    """
    files = rows.groupBy(file).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = F.coalesce(F.sum("_rows").over(Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select(file, (earlier - F.col("_first")).alias("_offset"))
    return rows.join(F.broadcast(offsets), file).withColumn(SOURCE_ROW, F.col(place) + F.col("_offset")).drop("_offset")


def read_csv_export(
    spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True, with_position: bool = True
) -> DataFrame:
    """A CSV export (header, RFC 4180 quoting) typed to the table's schema.

    Quoted fields may hold commas, quotes and line breaks; ``multiline`` reads
    each file whole so that such fields parse, at the cost of one task per
    file. Exports known to hold one record per line can pass
    ``multiline=False`` and let Spark split large files across tasks.

    With ``with_position`` (only for whole-file reads) the result gets
    ``source_row``, the row's 0-based position in the export: a file read whole
    by one task gives its rows consecutive ids, so only one row for each file
    is needed to number them all.

    ``_unreadable`` says what is wrong with a row, and ``_record`` keeps the text
    of such rows. A file whose header names other columns ends the read with an
    error, so that no value lands in the wrong column.
    """
    if with_position and not multiline:
        raise ValueError("row positions need whole-file reads (multiline=True)")
    text_schema = T.StructType([T.StructField(name, T.StringType()) for name in [*spec.column_names, MALFORMED]])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .csv(path)
    )
    keep = (MALFORMED, FIELDS)
    if with_position:
        raw = number_rows(raw.select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_seq")), "_file", "_seq")
        keep += (SOURCE_ROW,)
    typed = typed_from_text(raw.withColumn(FIELDS, F.struct(*spec.column_names)), spec, keep, CSV_MISSING)
    problem = F.when(F.col(MALFORMED).isNotNull(), F.lit(WRONG_FIELDS)).otherwise(F.col(UNREADABLE))
    record = F.coalesce(MALFORMED, F.to_csv(FIELDS, {"escape": '"'}))
    typed = typed.withColumn(UNREADABLE, problem).withColumn(RECORD, F.when(F.col(UNREADABLE).isNotNull(), record))
    return typed.drop(MALFORMED, FIELDS)


def compare_by_position(
    typed: DataFrame, reference: DataFrame, spec: TableSpec, position: str = "source_row"
) -> DataFrame:
    """Per column of ``spec``: typed NULLs and rows that differ from ``reference``.

    Both sides carry ``position``; values are compared NULL-safely.
    """
    left = typed.select(position, *[F.col(c.name).alias(f"l_{c.name}") for c in spec.columns])
    right = reference.select(position, *[F.col(c.name).alias(f"r_{c.name}") for c in spec.columns])
    joined = left.join(right, position, "full")
    aggs = []
    for c in spec.columns:
        aggs.append(F.count_if(F.col(f"l_{c.name}").isNull()).alias(f"n_{c.name}"))
        aggs.append(F.count_if(~F.col(f"l_{c.name}").eqNullSafe(F.col(f"r_{c.name}"))).alias(f"m_{c.name}"))
    counts = joined.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(c.name).alias("column_name"),
            F.col(f"n_{c.name}").alias("values_null"),
            F.col(f"m_{c.name}").alias("values_mismatched"),
        )
        for c in spec.columns
    ]
    return counts.select(F.lit(spec.name).alias("table_name"), F.inline(F.array(*pairs)))


def rows_equal_by_position(
    typed: DataFrame, reference: DataFrame, spec: TableSpec, position: str = "source_row"
) -> DataFrame:
    """One row: rows_read of ``typed`` and rows_equal (every column equal to the reference row)."""
    names = [c.name for c in spec.columns]
    left = typed.select(position, F.struct(*names).alias("l"))
    right = reference.select(position, F.struct(*names).alias("r"))
    joined = left.join(right, position, "left")
    return joined.agg(
        F.lit(spec.name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("l").eqNullSafe(F.col("r"))).alias("rows_equal"),
    )
