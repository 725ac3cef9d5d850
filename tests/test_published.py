"""Published models in later sessions."""

import pytest

from adkpi.operators import models
from adkpi.plans import published
from tests.helpers import raw_rows


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_publishing_again_replaces_definitions(spark, tmp_path):
    folder, data = str(tmp_path / "models"), str(tmp_path)
    raw_rows(spark, [{"date": "2025-07-01", "spend": 1.0, "conversions": 3}, {"date": None, "campaign": "x"}]).write.parquet(f"{data}/ads_spend_raw.parquet")
    published.publish_models(spark, "/nowhere", folder, {"kpi_daily": "SELECT 1 AS one"})
    first, second = (sorted(map(tuple, published.publish_kpi_models(spark, data, folder).collect())) for _ in range(2))
    assert first == second and [r[:2] + r[4:] for r in first] == [("fact_ads_daily", 2, 1.0, 3), ("kpi_daily", 2, 1.0, 3)]


def test_only_names_of_views_are_registered(spark, tmp_path):
    published.publish_models(spark, "/nowhere", str(tmp_path / "models"), {"a; b": "SELECT 1"})
    with pytest.raises(ValueError, match="not a name"):
        published.use_published_models(spark, str(tmp_path / "models"))
