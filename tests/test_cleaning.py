"""Cleaning rules on small hand-made rows covering every branch."""

from __future__ import annotations

import datetime as dt

import pytest

from canopy.operators import cleaning

SURVEYED = dt.datetime(2024, 3, 1, 10, 0)
LOADED = dt.datetime(2024, 4, 1, 10, 0)


def raw_row(tree_id, species, common, age, cond, height, spread, trunk, town, lat, long):
    return (tree_id, species, common, age, cond, height, spread, trunk, town, lat, long, SURVEYED, LOADED, "f_001.csv")


# Invented survey rows: every recode branch, malformed sizes, doubled quotes,
# a double space, wrong case, a repeated id, a missing coordinate and each
# required field missing.
ROWS = [
    raw_row(1, "Acer alpha", "Maple", "Young", "Good", "5 metres", "2 metres", "30cm", "Northfield", 53.40, -6.20),
    raw_row(2, "Acer alpha", "Maple", "Newly Planted", "Fair to Good", "2.5metres", "1metres", "12.7 cm",
            "Northfield", 53.40, -6.20),
    raw_row(3, "Acer alpha", "Maple", "Semi-Mature", "Fair", "5-10 metres", "3 Metres", "n/a", "Southbank",
            53.45, -6.15),
    raw_row(4, "Tilia beta", "Lime", "Mature", "Poor", "12", "6", "45", "Southbank", 53.46, -6.16),
    raw_row(5, "Tilia beta", "Lime", "Veteran", "Fair - Poor", "", "", "", "", 53.50, -6.10),
    raw_row(6, 'Sorbus "Gamma"', "Rowan", "", None, "4 metres", "2 metres", "1e2cm", "Northfield", None, -6.30),
    raw_row(7, "Stump", "Stump", "mature", "Dead", "0 metres", "0 metres", "80cm", "Southbank", 53.47, -6.17),
    raw_row(7, "Tilia  beta", "Lime", "Young", "good", "3 metres", "1 metres", "9cm", "", 53.48, -6.18),
    raw_row(None, "Acer alpha", "Maple", "Young", "Good", "1 metres", "1 metres", "5cm", "Northfield", 53.41, -6.21),
    raw_row(9, "", "Maple", "Young", "Good", "1 metres", "1 metres", "5cm", "Northfield", 53.41, -6.21),
    raw_row(10, "Acer alpha", "", "Young", "Good", "1 metres", "1 metres", "5cm", "Northfield", 53.41, -6.21),
]

EXPECTED = {
    # tree_id, condition -> height, spread, trunk, town, age_category, health_index
    (1, "Good"): (5.0, 2.0, 30, "Northfield", "Young", 3),
    (2, "Fair to Good"): (2.5, 1.0, 12, "Northfield", "Young", 2),
    (3, "Fair"): (None, None, None, "Southbank", "Mature", 2),
    (4, "Poor"): (12.0, 6.0, 45, "Southbank", "Mature", 1),
    (5, "Fair - Poor"): (None, None, None, None, "Unknown", 1),
    (6, "Unknown"): (4.0, 2.0, None, "Northfield", "Unknown", 0),
    (7, "Dead"): (0.0, 0.0, 80, "Southbank", "Unknown", 0),
    (7, "good"): (3.0, 1.0, 9, None, "Young", 0),
}


def test_blank_to_null_only_touches_strings(spark):
    df = spark.createDataFrame([("", 1, " ")], "a string, b int, c string")
    row = cleaning.blank_to_null(df).first()
    assert (row.a, row.b, row.c) == (None, 1, " ")


def test_normalized_names_collide(spark):
    df = spark.createDataFrame([(1, 2)], "`Tree ID` int, `tree id` int")
    with pytest.raises(ValueError):
        cleaning.normalize_columns(df)
    ok = cleaning.normalize_columns(spark.createDataFrame([(1,)], "`Tree ID` int"))
    assert ok.columns == ["tree_id"]
