"""Range estimates from daily summaries stay within their bounds of the exact figures."""

import bisect
import math
import os
from itertools import pairwise

import pytest

from adkpi.operators import summaries
from adkpi.operators.ranges import parsed_requests
from adkpi.plans import analytics
from adkpi.schema import REQUESTS_SCHEMA
from adkpi.sources import tables
from tests.helpers import raw_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_request_is_answered_within_the_bounds(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = tables.ads_spend_raw(spark, folder).where("date is not null").select("date", "account", "campaign", "spend").collect()
    rows.sort(key=lambda r: r.date)
    dates = [r.date for r in rows]
    asked = parsed_requests(tables.metric_requests(spark, folder)).where("start_d is not null and end_d is not null").collect()
    got = {r.request_id: r for r in analytics.request_campaign_estimates(spark, folder).collect()}
    assert set(got) == {r.request_id for r in asked}
    exact = {}
    for r in asked:
        if (r.start_d, r.end_d) not in exact:
            own = rows[bisect.bisect_left(dates, r.start_d) : bisect.bisect_right(dates, r.end_d)]
            names = {(x.account, x.campaign) for x in own if x.campaign is not None}
            exact[r.start_d, r.end_d] = sorted(x.spend for x in own if x.spend is not None), len(names)
        spends, campaigns = exact[r.start_d, r.end_d]
        found, n = got[r.request_id], len(spends)
        assert found.spend_rows == n
        assert abs(found.campaigns_estimate - campaigns) <= max(1, 0.05 * campaigns)
        for q, spend in ((0.5, found.p50_spend), (0.9, found.p90_spend)):
            if not n:
                assert spend is None
                continue
            numbers = bisect.bisect_left(spends, spend) + 1, bisect.bisect_right(spends, spend)
            wanted, allowed = math.ceil(q * n), max(1, 0.01 * n)
            assert numbers[0] <= numbers[1] and numbers[0] - allowed <= wanted <= numbers[1] + allowed


def test_sketches_are_not_shuffled_for_ranges(spark, tmp_path):
    day = lambda i: {"date": f"2025-07-{i:02}", "spend": float(i)}
    summaries.summary_blocks(summaries.daily_summaries(raw_rows(spark, [day(i) for i in range(1, 21)]))).write.parquet(str(tmp_path / "blocks"))
    asked = spark.createDataFrame([(1, None, "2025-07-02", "2025-07-18")], REQUESTS_SCHEMA)
    answers = summaries.request_campaign_estimates(asked, spark.read.parquet(str(tmp_path / "blocks")))
    assert answers.select("spend_rows", "p50_spend").first() == (17, 10.0)
    plan = answers._jdf.queryExecution().executedPlan().toString()
    # Merging takes its rows from the join with the summaries, without an exchange between them.
    merging = [line for line in plan.split("\n") if "Aggregate" in line and "kll_merge_agg_double" in line]
    assert merging and not any("Exchange" in a and "partial_kll" in b for a, b in pairwise(plan.split("\n")))
