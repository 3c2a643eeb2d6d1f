"""The whole trip job end to end: every dataset is written and published consistently."""

from __future__ import annotations

from tripscope.plans import catalog
from tripscope.plans.trips import read_trip_table


def test_a_new_month_refreshes_every_dataset_in_place(spark, sf0001):
    rows = {r.dataset: (r.rows_before, r.rows_after) for r in catalog.monthly_refresh(spark, sf0001).collect()}
    earlier, new = (catalog.read_table(spark, sf0001, t).count() for t in ("yellow_trips", "yellow_trips_drift"))
    assert rows["raw_data"] == (earlier, earlier + new)
    trips = catalog.derived_trips(spark, sf0001).count()
    both = (trips, trips + catalog.new_month_trips(spark, sf0001).count())
    assert rows["transformed_data"] == rows["pca_data"] == rows["clustered_data"] == both
    assert rows["pca_variance"] == (10, 10) and rows["correlation"] == (324, 324) and rows["k_score"] == (9, 9)
