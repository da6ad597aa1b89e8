"""Estimated delivery times come closer to the true ones than any single number of days."""

from __future__ import annotations

import statistics

import pytest

from starmart import jobs

from tests.conftest import duck, raw_dir

TIMES_SQL = """
SELECT DISTINCT order_id, order_purchase_timestamp >= TIMESTAMP '2018-05-01' AS scored,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400 AS days
FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
"""


@pytest.mark.parametrize("export", ["odd", "sf0.01", "sf0.1"])
def test_estimates_beat_the_median_of_past_orders(spark, export):
    times = duck(raw_dir(export)).execute(TIMES_SQL).fetchall()
    past, true = [d for _, scored, d in times if not scored], {o: d for o, scored, d in times if scored}
    estimated = {r.order_id: r.estimated_days for r in jobs.delivery_time_estimate(spark, raw_dir(export)).collect()}
    assert estimated.keys() == true.keys() and min(estimated.values()) >= 0
    constant = statistics.median(past)
    error = statistics.fmean(abs(estimated[o] - d) for o, d in true.items())
    share = error / statistics.fmean(abs(constant - d) for d in true.values())
    assert share <= 0.96
