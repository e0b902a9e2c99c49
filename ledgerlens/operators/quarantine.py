"""Row rules of the loader and the reason a raw row is rejected.

Each raw row gets ``reason`` = the first rule it breaks, in this order:

1. ``duplicate`` — a key of the row was stored earlier (see ``dedup``);
2. ``not_null`` — a required column is NULL;
3. ``domain`` — a categorical value is outside its value set (exact text);
4. ``check`` — a numeric or date check fails (SQL semantics: NULL passes);
5. ``orphan`` — a non-NULL reference has no row among the *clean* rows of the
   parent table.

Rows of text exports that cannot be read (``unreadable``) are taken out before,
so that they never stand in the way of a readable row with the same key.

``reason`` is NULL for rows that load. All rules except the reference check are
row-local expressions. For a reference, the distinct referenced values are
compared with the parent's clean keys (key sets only), and the few values
that have no parent are joined back to the rows — broadcast after a size
check — so the rows are not shuffled for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import DUPLICATE, apply_repeated, repeated_key_sets
from ledgerlens.operators.joins import join_measured, join_shuffled, measure
from ledgerlens.sources.schemas import TableSpec

REASON = "quarantine_reason"
UNREADABLE_ROW = "unreadable"
REASONS = (UNREADABLE_ROW, "duplicate", "not_null", "domain", "check", "orphan")


def _any(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def not_null_violation(spec: TableSpec) -> Column:
    return _any([F.col(c).isNull() for c in spec.required_columns])


def domain_violation(spec: TableSpec) -> Column:
    return _any(
        [
            F.col(c).isNotNull() & ~F.col(c).isin(*values)
            for c, values in spec.domains.items()
        ]
    )


def check_violation(spec: TableSpec) -> Column:
    conds = [F.coalesce(F.col(c) <= 0, F.lit(False)) for c in spec.positive]
    conds += [F.coalesce(F.col(c) < 0, F.lit(False)) for c in spec.non_negative]
    conds += [
        F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False)) for c, lo, hi in spec.ranges
    ]
    for later, earlier, strict in spec.ordered:
        bad = F.col(later) <= F.col(earlier) if strict else F.col(later) < F.col(earlier)
        conds.append(F.coalesce(bad, F.lit(False)))
    return _any(conds)


def annotate(
    spec: TableSpec, rows: DataFrame, clean_parents: dict[str, DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """Raw rows (with stored position) plus ``reason``; NULL reason = clean row.

    ``clean_parents`` maps each referenced table name to its clean rows.
    Returns the annotated rows and the persisted side sets they join; the
    caller unpersists those once the rows are written.
    """
    dedup_sets = repeated_key_sets(rows, spec.keys)
    absent_sets = []
    for i, (column, parent, parent_column) in enumerate(spec.references):
        ref = f"_ref_{i}"
        referenced = rows.select(F.col(column).alias(ref)).where(F.col(ref).isNotNull()).distinct()
        parent_keys = clean_parents[parent].select(F.col(parent_column).alias(ref))
        absent = join_shuffled(referenced, parent_keys, ref, "left_anti").withColumn(f"_missing_{i}", F.lit(True))
        absent_sets.append(absent)
    measured = measure(dedup_sets + absent_sets)
    out = apply_repeated(rows, spec.keys, measured[: len(dedup_sets)])
    orphan_flags = []
    for i, ((column, _, _), side) in enumerate(zip(spec.references, measured[len(dedup_sets):])):
        absent = side[0]
        out = join_measured(out, side, out[column] == absent[f"_ref_{i}"], "left").drop(f"_ref_{i}")
        orphan_flags.append(F.coalesce(F.col(f"_missing_{i}"), F.lit(False)))
    reason = (
        F.when(F.col(DUPLICATE), F.lit("duplicate"))
        .when(not_null_violation(spec), F.lit("not_null"))
        .when(domain_violation(spec), F.lit("domain"))
        .when(check_violation(spec), F.lit("check"))
        .when(_any(orphan_flags), F.lit("orphan"))
    )
    helper = [DUPLICATE] + [f"_missing_{i}" for i in range(len(spec.references))]
    return out.withColumn(REASON, reason).drop(*helper), [side for side, _ in measured]
