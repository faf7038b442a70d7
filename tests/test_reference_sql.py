"""Each report equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import duck

from daylake.plans import  sensors
from daylake.plans.sql import reference_sql


def _roots(base: str) -> list[str]:
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        out.append(os.path.join(base, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def test_approx_distinct_entities_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    actual = sensors.approx_distinct_entities_daily(spark, root).toPandas().set_index("date")
    exact = duck(root).sql(reference_sql("approx_distinct_entities_daily")).df()
    exact["date"] = exact["date"].dt.date
    exact = exact.set_index("date")
    assert len(actual) == len(exact)
    for d, row in exact.iterrows():
        assert actual.loc[d, "rows"] == row["rows"]
        assert abs(actual.loc[d, "entities"] - row["entities"]) <= 0.05 * row["entities"]
