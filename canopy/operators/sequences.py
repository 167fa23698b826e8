"""Per-key sequence operations that tolerate hot keys.

A plain ``lag(...) OVER (PARTITION BY key ORDER BY t)`` sends every row of
a key to one task; a tree or inspector holding a third of all rows would
make that task a third of the job. These helpers split each key's timeline
into slices (for example days), run the window per (key, slice) and then
carry values across slice boundaries using one summary row per
(key, slice). The summaries are grouped aggregates (map-side combined), and
the window over them sees one row per non-empty slice of a key - a number
bounded by the timeline's length, not by the data.

The slice expression must not decrease along the order: rows of a later
slice always come later in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
# One struct of the keys and the slice. Structs with equal NULL fields are equal,
# so a plain equality join on it pairs NULL keys too and reuses the windows' partitioning.
CELL = "_cell"


def _with_cell(df: DataFrame, keys: Sequence[str], slice_expr: Column) -> DataFrame:
    return df.withColumn(CELL, F.struct(*keys, slice_expr.alias(SLICE)))


def _across_slices(keys: Sequence[str], descending: bool = False):
    """Window over one key's slice summaries."""
    at = F.col(CELL)[SLICE]
    return Window.partitionBy(*[F.col(CELL)[k] for k in keys]).orderBy(at.desc() if descending else at)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   slice_expr: Column, direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``values`` within each key, in ``order``.

    ``order`` must be a total order within a key (add an id to break ties).
    New columns are named ``prefix + value`` (default ``prev_`` / ``next_``).
    The first (or last) row of a key gets NULLs.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prev = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if prev else "next_")
    keys, order, values = list(keys), list(order), list(values)
    sliced = _with_cell(df, keys, slice_expr)
    ordering = _order_cols(order) if prev else [F.col(c).desc() for c in order]
    in_slice = Window.partitionBy(CELL).orderBy(*ordering)
    local = sliced.withColumns(
        {f"_n_{v}": F.lag(v).over(in_slice) for v in values}
    ).withColumn("_edge", F.row_number().over(in_slice) == 1)

    edge_row = F.struct(*[F.col(v).alias(v) for v in values])
    pick = F.max_by if prev else F.min_by
    summaries = sliced.groupBy(CELL).agg(pick(edge_row, F.struct(*order)).alias("_end"))
    across = _across_slices(keys, descending=not prev)
    carry = summaries.select(CELL, F.lag("_end").over(across).alias("_carry"))

    joined = local.join(carry, CELL, "left")
    return joined.withColumns(
        {f"{prefix}{v}": F.when(F.col("_edge"), F.col("_carry")[v]).otherwise(F.col(f"_n_{v}")) for v in values}
    ).drop(CELL, "_edge", "_carry", *[f"_n_{v}" for v in values])


def with_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_expr: Column,
              compare: Sequence[str], starts_run, start_value: str, out: str) -> DataFrame:
    """Split each key's rows into runs and tag every row with its run's start.

    A row starts a run when it is its key's first row or when
    ``starts_run(prev, cur)`` holds, where ``prev`` and ``cur`` map each
    name in ``compare`` to the previous and the current row's column.
    ``out`` is the ``start_value`` of the row's run start; ``prev_<c>``
    columns and a boolean ``run_start`` are added too.

    One window per (key, slice) finds starts inside a slice; one summary
    row per (key, slice) - its first and last rows and its last start -
    decides whether a slice's first row starts a run and carries the open
    run into later slices. The summary aggregate and the join back to the rows
    reuse the window's partitioning; only summaries are shuffled again.
    """
    keys, order, compare = list(keys), list(order), list(compare)
    sliced = _with_cell(df, keys, slice_expr)
    w = Window.partitionBy(CELL).orderBy(*_order_cols(order))
    prev_local = {c: F.lag(c).over(w) for c in compare}
    loc = sliced.withColumns({f"_p_{c}": e for c, e in prev_local.items()}).withColumn(
        "_rn", F.row_number().over(w)
    )
    local_start = (F.col("_rn") > 1) & starts_run(
        {c: F.col(f"_p_{c}") for c in compare}, {c: F.col(c) for c in compare}
    )
    loc = loc.withColumn("_ls", F.when(local_start, F.col(start_value)))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loc = loc.withColumn("_run", F.last("_ls", ignorenulls=True).over(upto))

    at = F.struct(*order)
    summary = loc.groupBy(CELL).agg(
        F.min_by(F.struct(*[F.col(c) for c in dict.fromkeys([*compare, start_value])]), at).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in compare]), at).alias("_last"),
        F.max_by("_ls", F.when(F.col("_ls").isNotNull(), at)).alias("_slice_start"),
    )
    sw = _across_slices(keys)
    summary = summary.withColumn("_prev_last", F.lag("_last").over(sw))
    first_starts = F.col("_prev_last").isNull() | F.coalesce(
        starts_run({c: F.col("_prev_last")[c] for c in compare}, {c: F.col("_first")[c] for c in compare}),
        F.lit(False),
    )
    summary = summary.withColumn("_first_start", first_starts).withColumn(
        "_eff", F.coalesce(F.col("_slice_start"), F.when(F.col("_first_start"), F.col("_first")[start_value]))
    )
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        CELL,
        "_first_start",
        F.col("_first")[start_value].alias("_first_value"),
        "_prev_last",
        F.last("_eff", ignorenulls=True).over(before).alias("_carry"),
    )
    joined = loc.join(carry, CELL, "left")
    first = F.col("_rn") == 1
    return joined.withColumns(
        {
            **{f"prev_{c}": F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_p_{c}")) for c in compare},
            "run_start": F.when(first, F.col("_first_start")).otherwise(F.coalesce(local_start, F.lit(False))),
            out: F.coalesce(
                F.col("_run"), F.when(F.col("_first_start"), F.col("_first_value")), F.col("_carry")
            ),
        }
    ).drop(CELL, "_rn", "_ls", "_run", "_first_start", "_first_value", "_prev_last", "_carry",
           *[f"_p_{c}" for c in compare])
