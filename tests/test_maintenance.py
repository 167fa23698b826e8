"""Maintenance map ordering and carbon estimates over current trees."""

from __future__ import annotations

import pytest
from canopy.operators import maintenance


def test_carbon_grows_with_size(spark):
    # Made-up trees of growing size, plus one without a trunk measure.
    rows = [(1, "A", "T", 10, 5.0), (2, "A", "T", 20, 5.0), (3, "A", "T", 20, 10.0), (4, "A", "T", None, 8.0),
            (5, "QUERCUS robur", "T", 20, 10.0), (6, "Populus nigra", "T", 20, 10.0)]
    df = spark.createDataFrame(rows, "tree_id bigint, species_desc string, town string, trunk int, height double")
    out = {r.tree_id: r for r in maintenance.carbon_estimates(df).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6}
    assert [i for i, r in sorted(out.items()) if not r.estimated] == [4] and out[4].carbon_kg is None
    assert out[6].carbon_kg < out[3].carbon_kg < out[5].carbon_kg
    assert out[1].carbon_kg < out[2].carbon_kg < out[3].carbon_kg
    assert out[1].co2e_kg == pytest.approx(out[1].carbon_kg * 44 / 12)
    assert out[1].total_biomass_kg == pytest.approx(out[1].above_ground_biomass_kg * 1.26)
