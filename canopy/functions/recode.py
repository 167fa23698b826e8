"""Label recodes: age classes and health scores.

Matching is exact and case-sensitive with no trimming, so ``'good'`` or
``'Good '`` fall through to the default. Both recodes compile to one
``CASE WHEN`` expression that stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age labels grouped into the three age classes; anything else is 'Unknown'.
AGE_CLASSES: dict[str, tuple[str, ...]] = {
    "Young": ("Young", "Newly Planted"),
    "Mature": ("Semi-Mature", "Mature"),
}
AGE_DEFAULT = "Unknown"

# Condition labels and their health score; anything else scores 0.
HEALTH_SCORES: dict[int, tuple[str, ...]] = {
    3: ("Good",),
    2: ("Fair", "Fair to Good"),
    1: ("Poor", "Fair - Poor"),
}
HEALTH_DEFAULT = 0

# A health score at or above this counts as a healthy tree.
HEALTHY_THRESHOLD = 2


def recode(col: Column | str, mapping: Mapping[object, Sequence[str]], default: object) -> Column:
    """Map groups of exact labels to values; unmatched and NULL get ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for value, labels in mapping.items():
        cond = c.isin(*labels)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def age_category(col: Column | str = "age_desc") -> Column:
    return recode(col, AGE_CLASSES, AGE_DEFAULT)


def health_index(col: Column | str = "condition") -> Column:
    return recode(col, HEALTH_SCORES, HEALTH_DEFAULT).cast("int")


def is_healthy(col: Column | str = "health_index", threshold: int = HEALTHY_THRESHOLD) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c >= F.lit(threshold)
