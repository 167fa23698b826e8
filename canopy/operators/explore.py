"""Dashboard views: facet options, the opening selection and saved selections.

A saved selection lists species and conditions; an empty list places no
constraint, repeated entries change nothing and NULL entries match nothing.

Applying every saved selection to every tree would multiply the inventory
by the number of selections. Instead the inventory is aggregated once by
(species, condition, report keys) and rolled up to four pattern levels -
both labels, species only, condition only, neither - with a rolled-up label
written as NULL. Each selection becomes at most |species| x |conditions|
patterns (NULL for an empty list), and a null-safe equi-join of patterns to
the rolled-up aggregate gives every selection's totals. A selection's
patterns are disjoint, so summing over them is exact. The join sides are
aggregates and pattern lists, never the row-level table. Selections that list
the same species and conditions are worked out once: one without species has
a row for every species, so many of them would make rows by the product of both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.recode import is_healthy
from canopy.operators.sampling import U, smallest_per_group, with_draw

SPECIES = "species_desc"
CONDITION = "condition"
PAT_S = "_pat_species"
PAT_C = "_pat_condition"
FACETS = (SPECIES, CONDITION)


def facet_options(c: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Sorted distinct non-NULL values of each facet column."""
    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets])
    return (
        c.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("facet", "value")
    )


def default_selection(c: DataFrame, k: int = 5) -> DataFrame:
    """Every row of the ``k`` most common species (ties to the smaller name)."""
    top = (
        c.groupBy(SPECIES)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(SPECIES))
        .limit(k)
        .select(SPECIES)
    )
    # ``top`` holds at most k rows, so broadcasting it is bounded.
    return c.join(F.broadcast(top), SPECIES, "left_semi").select(*c.columns)


def facet_predicate(values: Mapping[str, Sequence[str]]) -> Column:
    """AND of ``col IN values`` over non-empty facets; all empty selects every row."""
    cond = F.lit(True)
    for col, vals in values.items():
        vals = [v for v in dict.fromkeys(vals) if v is not None]
        if values[col]:
            cond = cond & (F.col(col).isin(*vals) if vals else F.lit(False))
    return cond


def _pattern_values(col: str) -> Column:
    empty = F.size(F.col(col)) == 0
    return F.when(empty, F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.array_compact(F.col(col)))
    )


def selection_patterns(filters: DataFrame) -> DataFrame:
    """One row per saved selection and (species, condition) pattern; NULL matches any."""
    return filters.select(
        "filter_id",
        F.explode(_pattern_values("species")).alias(PAT_S),
        "conditions",
    ).select("filter_id", PAT_S, F.explode(_pattern_values("conditions")).alias(PAT_C))


def once_per_selection(view: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Work ``view`` (c, filters, ...) out once for saved selections that list the same entries, then give each its rows."""

    @wraps(view)
    def shared(c: DataFrame, filters: DataFrame, *args, **options) -> DataFrame:
        lists = [F.array_sort(F.array_distinct(x)).alias(x) for x in ("species", "conditions")]
        asked = filters.select("filter_id", *lists).withColumn("_asked", F.to_json(F.struct("species", "conditions")))
        first = asked.groupBy("_asked").agg(F.min_by(F.struct("filter_id", "species", "conditions"), "filter_id").alias("_f"))
        rows = view(c, first.select("_f.*"), *args, **options)
        members = asked.select("filter_id", "_asked").join(first.select("_asked", F.col("_f.filter_id").alias("_first")), "_asked")
        return rows.withColumnRenamed("filter_id", "_first").join(members, "_first").select(*rows.columns)

    return shared


def _levels() -> Column:
    none = F.lit(None).cast("string")
    return F.array(
        *[
            F.struct(s.alias(PAT_S), cnd.alias(PAT_C))
            for s in (F.col(SPECIES), none)
            for cnd in (F.col(CONDITION), none)
        ]
    )


def rolled_up(base: DataFrame, by: Sequence[str], sums: Sequence[str], mins: Sequence[str] = (),
              maxs: Sequence[str] = ()) -> DataFrame:
    """Roll an aggregate keyed by species, condition and ``by`` up to the four pattern levels."""
    exploded = base.select("*", F.inline(_levels()))
    aggs = [F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in mins] + [F.max(c).alias(c) for c in maxs]
    return exploded.groupBy(PAT_S, PAT_C, *by).agg(*aggs)


def per_selection(patterns: DataFrame, levels: DataFrame, by: Sequence[str], sums: Sequence[str],
                  mins: Sequence[str] = (), maxs: Sequence[str] = ()) -> DataFrame:
    """Totals per saved selection and ``by`` keys from pattern-level aggregates."""
    lv = levels.withColumnsRenamed({PAT_S: "_ls", PAT_C: "_lc"})
    joined = patterns.join(
        lv,
        patterns[PAT_S].eqNullSafe(lv["_ls"]) & patterns[PAT_C].eqNullSafe(lv["_lc"]),
        "inner",
    )
    aggs = [F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in mins] + [F.max(c).alias(c) for c in maxs]
    return joined.groupBy("filter_id", *by).agg(*aggs)


def _selection_totals(c: DataFrame, filters: DataFrame, by: Sequence[str], measures: Mapping[str, Column],
                      mins: Mapping[str, Column] | None = None, maxs: Mapping[str, Column] | None = None,
                      where: Column | None = None) -> DataFrame:
    src = c.where(where) if where is not None else c
    mins, maxs = dict(mins or {}), dict(maxs or {})
    keys = list(dict.fromkeys([SPECIES, CONDITION, *by]))
    base = src.groupBy(*keys).agg(
        *[F.sum(e).alias(n) for n, e in measures.items()],
        *[F.min(e).alias(n) for n, e in mins.items()],
        *[F.max(e).alias(n) for n, e in maxs.items()],
    )
    levels = rolled_up(base, by, list(measures), list(mins), list(maxs))
    return per_selection(selection_patterns(filters), levels, by, list(measures), list(mins), list(maxs))


def facet_filter_counts(c: DataFrame, filters: DataFrame) -> DataFrame:
    """Selected and healthy rows per saved selection, zero counts included."""
    totals = _selection_totals(
        c, filters, [], {"matched_rows": F.lit(1), "healthy_rows": F.when(is_healthy(), 1).otherwise(0)}
    )
    return (
        filters.select("filter_id")
        .join(totals, "filter_id", "left")
        .select(
            "filter_id",
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
            F.coalesce("healthy_rows", F.lit(0)).cast("bigint").alias("healthy_rows"),
        )
    )


def _top_per_selection(totals: DataFrame, key: str, measure: str, k: int, descending: bool = True) -> DataFrame:
    order = F.desc(measure) if descending else F.asc(measure)
    w = Window.partitionBy("filter_id").orderBy(order, F.asc(key))
    return totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


@once_per_selection
def filtered_top_species(c: DataFrame, filters: DataFrame, k: int = 10) -> DataFrame:
    totals = _selection_totals(c, filters, [SPECIES], {"count": F.lit(1)})
    return _top_per_selection(totals, SPECIES, "count", k).select(
        "filter_id", SPECIES, F.col("count").cast("bigint").alias("count")
    )


@once_per_selection
def filtered_condition_shares(c: DataFrame, filters: DataFrame) -> DataFrame:
    from canopy.functions.stats import ratio_half_up

    totals = _selection_totals(c, filters, [CONDITION], {"count": F.lit(1)})
    n = F.sum("count").over(Window.partitionBy("filter_id"))
    return totals.select(
        "filter_id",
        CONDITION,
        F.col("count").cast("bigint").alias("count"),
        ratio_half_up(F.col("count") * F.lit(100), n, 1).alias("percent"),
    )


@once_per_selection
def filtered_age_counts(c: DataFrame, filters: DataFrame) -> DataFrame:
    totals = _selection_totals(c, filters, ["age_category"], {"count": F.lit(1)})
    return totals.select("filter_id", "age_category", F.col("count").cast("bigint").alias("count"))


@once_per_selection
def filtered_top_named_towns(c: DataFrame, filters: DataFrame, k: int = 10) -> DataFrame:
    totals = _selection_totals(
        c, filters, ["town"], {"n": F.lit(1), "score": F.col("health_index")}, where=F.col("town").isNotNull()
    ).withColumn("avg_health_index", F.col("score").cast("double") / F.col("n"))
    return _top_per_selection(totals, "town", "avg_health_index", k).select("filter_id", "town", "avg_health_index")


@once_per_selection
def filtered_marker_clusters(c: DataFrame, filters: DataFrame, zoom: int = 11, cell_px: int = 64) -> DataFrame:
    from canopy.functions.geo import cell_x, cell_y, valid_point
    from canopy.functions.stats import exact
    from canopy.operators.spatial import clamped_mean

    cells = c.where(valid_point()).withColumns(
        {"cell_x": cell_x("long", zoom, cell_px), "cell_y": cell_y("lat", zoom, cell_px)}
    )
    totals = _selection_totals(
        cells,
        filters,
        ["cell_x", "cell_y"],
        {"tree_count": F.lit(1), "lat_sum": exact("lat"), "long_sum": exact("long")},
        mins={"lat_min": F.col("lat"), "long_min": F.col("long")},
        maxs={"lat_max": F.col("lat"), "long_max": F.col("long")},
    )
    return totals.select(
        "filter_id",
        "cell_x",
        "cell_y",
        F.col("tree_count").cast("bigint").alias("tree_count"),
        clamped_mean("lat_sum", "tree_count", "lat_min", "lat_max").alias("lat"),
        clamped_mean("long_sum", "tree_count", "long_min", "long_max").alias("long"),
    )


MAP_COLUMNS = ("tree_id", "lat", "long", SPECIES, CONDITION)


@once_per_selection
def filtered_map_sample(c: DataFrame, filters: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Per saved selection, a uniform sample of at most ``n`` selected rows.

    Every row draws one number from its content; the selection's sample is its
    ``n`` rows with the smallest draws. Those are among the ``n`` smallest of their
    own species and condition, so rows are ranked once per such pair, and only
    the survivors are copied to the wider groups that selections ask for.
    """
    drawn = smallest_per_group(with_draw(c.select(*MAP_COLUMNS), seed), [SPECIES, CONDITION], n)
    per_group = smallest_per_group(drawn.select("*", F.inline(_levels())), [PAT_S, PAT_C], n)
    patterns = selection_patterns(filters)
    grp = per_group.withColumnsRenamed({PAT_S: "_ls", PAT_C: "_lc"})
    joined = patterns.join(
        grp, patterns[PAT_S].eqNullSafe(grp["_ls"]) & patterns[PAT_C].eqNullSafe(grp["_lc"]), "inner"
    )
    w = Window.partitionBy("filter_id").orderBy(U)
    return (
        joined.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select("filter_id", *MAP_COLUMNS)
    )


def healthy_filter(c: DataFrame, threshold: int = 2) -> DataFrame:
    """Rows whose health score is at least ``threshold``."""
    return c.where(is_healthy("health_index", threshold))


def point_projection(c: DataFrame, cols: Sequence[str] = ("lat", "long", SPECIES, CONDITION)) -> DataFrame:
    """The columns a map needs, kept lazy and distributed."""
    return c.select(*cols)


def apply_facets(c: DataFrame, values: Mapping[str, Sequence[str]]) -> DataFrame:
    """One selection of facet values applied to the inventory; empty lists are no constraint."""
    return c.where(facet_predicate(values))
