"""Cleaning raw survey records into the processed inventory.

The steps run in this order, which matters: empty strings become NULL
before defaults are filled and before incomplete rows are dropped, so an
empty ``age_desc`` ends up ``'Unknown'`` and an empty ``species_desc``
drops its row. Repeated rows and repeated tree numbers are kept; the
inventory counts what the surveyors delivered.

All steps are narrow projections and one filter: the cleaned table keeps
the partitioning of its input and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.measures import parse_measure, parse_whole_measure
from canopy.functions.recode import age_category, health_index

# Columns a record must have to be kept.
REQUIRED = ("tree_id", "species_desc", "common_name")
# Labels given to missing age and condition values.
DEFAULTS = {"age_desc": "Unknown", "condition": "Unknown"}
# Measure columns and the unit written after their numbers.
DECIMAL_MEASURES = {"height": "metres", "spread": "metres"}
WHOLE_MEASURES = {"trunk": "cm"}
DERIVED = ("age_category", "health_index", "location")


def normalized_name(name: str) -> str:
    """Column header -> column name: spaces to ``_``, lower case."""
    return name.replace(" ", "_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_to_null(df: DataFrame) -> DataFrame:
    """Exactly ``''`` -> NULL in every string column; white space alone stays."""
    return df.withColumns({c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in _string_columns(df)})


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(present) if present else df


def incomplete(required: Sequence[str] = REQUIRED):
    cond = None
    for c in required:
        part = F.col(c).isNull()
        cond = part if cond is None else cond | part
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    return df.where(~incomplete(required))


def parse_measures(df: DataFrame) -> DataFrame:
    cols = {c: parse_measure(c, unit) for c, unit in DECIMAL_MEASURES.items() if c in df.columns}
    cols.update({c: parse_whole_measure(c, unit) for c, unit in WHOLE_MEASURES.items() if c in df.columns})
    return df.withColumns(cols)


def derive_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "age_category": age_category("age_desc"),
            "health_index": health_index("condition"),
            "location": F.struct(F.col("lat").alias("latitude"), F.col("long").alias("longitude")),
        }
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Raw survey records -> processed inventory (one row per surviving record).

    Adds ``age_category``, ``health_index`` and ``location``; parses
    ``height`` and ``spread`` to DOUBLE and ``trunk`` to INT in place.
    """
    return (
        raw.transform(blank_to_null)
        .transform(fill_defaults)
        .transform(drop_incomplete)
        .transform(parse_measures)
        .transform(derive_features)
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with the missing columns as ``reason``."""
    blanked = {c: F.nullif(F.col(c), F.lit("")) for c in REQUIRED if c in _string_columns(raw)}
    probe = {c: blanked.get(c, F.col(c)) for c in REQUIRED}
    missing = [F.when(probe[c].isNull(), F.lit(c)) for c in REQUIRED]
    cond = None
    for c in REQUIRED:
        cond = probe[c].isNull() if cond is None else cond | probe[c].isNull()
    return raw.where(cond).withColumn("reason", F.concat_ws(",", *missing))


def measure_parse_audit(raw: DataFrame) -> DataFrame:
    """Per measure column, kept rows with no value, a readable value, or unreadable text."""
    measures = {**DECIMAL_MEASURES, **WHOLE_MEASURES}
    kept = raw.transform(blank_to_null).transform(drop_incomplete)
    aggs = []
    for c, unit in measures.items():
        parsed = parse_whole_measure(c, unit) if c in WHOLE_MEASURES else parse_measure(c, unit)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}_missing"),
            F.count_if(parsed.isNotNull()).alias(f"{c}_parsed"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}_unparsed"),
        ]
    counts = kept.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"{c}_missing").alias("missing"),
                F.col(f"{c}_parsed").alias("parsed"),
                F.col(f"{c}_unparsed").alias("unparsed"),
            )
            for c in measures
        ]
    )
    return counts.select(F.inline(rows))


def schema_summary(cleaned: DataFrame) -> DataFrame:
    """One row per column of ``cleaned``: name, 1-based position, SQL type and the row count."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i).cast("int").alias("position"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col("row_count").alias("row_count"),
            )
            for i, f in enumerate(cleaned.schema.fields, start=1)
        ]
    )
    return cleaned.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(rows))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows, for printing a sample of a table."""
    return df.limit(n)
