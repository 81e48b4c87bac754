"""No finite amount or quantity makes a sum fail or vanish, whatever the session's overflow mode."""

import math

import pytest

from fixtures import MAPPING, SCHEMA, ts
from rfmforge.operators.summary import basket_by_segment, score_cells
from rfmforge.plans.insights import basket_size
from rfmforge.plans.rfm import rfm

LARGE = (1e9 + 0.25, 9.99e9, 6e13, 6e16, 6e19, 1e25, -6e19)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_of_large_amounts(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # Customers with two equal large lines each, and two customers alike, so that summaries add them up again.
        rows = [(f"{name}{i}", ts("2024-01-05 00:00:00"), x, x) for i, x in enumerate(LARGE) for name in "AB" for _ in range(2)]
        rows += [("C", ts("2024-01-06 00:00:00"), 0.1, 0.1)] * 3
        result = rfm(spark.createDataFrame(rows, SCHEMA), MAPPING, "2024-01-01", "2024-01-31")
        customers = {r["track_id"]: r for r in result.customers.collect()}
        for i, x in enumerate(LARGE):
            assert customers[f"A{i}"]["monetary_value"] == customers[f"B{i}"]["total_orders"] == 2 * x
        assert customers["C"]["monetary_value"] == 0.3
        expected = sum(r["monetary_value"] for r in customers.values())
        for table in (result.summary, score_cells(result.customers)):
            totals = table.select("total_monetary_value", "total_orders").collect()
            assert all(math.isfinite(v) for r in totals for v in r)
            assert math.isclose(sum(r[0] for r in totals), expected, rel_tol=1e-12)
        for table in (basket_by_segment(result.customers), basket_size(result.customers)):
            assert all(v is not None for r in table.collect() for v in r)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
