"""Parsing of size measures written with a unit, such as ``'7.5 metres'``.

The unit is removed everywhere it occurs (case-sensitive) and the rest must
be a plain decimal number with optional sign and surrounding white space.
Anything else - ranges, ``'approx 7'``, decimal commas, ``'7 Metres'``,
exponents - becomes NULL instead of failing the job, whether or not ANSI
mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point, surrounding white space.
PLAIN_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _strip_unit(col: Column, unit: str) -> Column:
    return F.replace(col, F.lit(unit), F.lit(""))


def parse_measure(col: Column | str, unit: str = "metres") -> Column:
    """Text with ``unit`` -> DOUBLE, NULL when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    rest = _strip_unit(c, unit)
    return F.when(rest.rlike(PLAIN_DECIMAL), F.trim(rest).try_cast("double"))


def parse_whole_measure(col: Column | str, unit: str = "cm") -> Column:
    """Text with ``unit`` -> INT truncated toward zero: ``'12.7 cm'`` gives 12."""
    c = F.col(col) if isinstance(col, str) else col
    rest = _strip_unit(c, unit)
    return F.when(rest.rlike(PLAIN_DECIMAL), F.trim(rest).try_cast("double").try_cast("int"))
