"""Replacing stored rows by business key, checked against a one-file-at-a-time model."""

import datetime as dt
import os
import random

import pytest

from adkpi.operators import upsert
from adkpi.schema import CSV_COLUMNS, DIMENSIONS
from tests.helpers import d, raw_rows

LOAD_TS = dt.datetime(2025, 8, 1, 6, 0, 0)


def batch_rows(spark, rows, file_name="batch.csv", arrived=dt.datetime(2025, 7, 10)):
    base = {"platform": "search", "account": "A", "campaign": "c1", "country": "US", "device": "mobile",
            "spend": None, "clicks": 0, "impressions": 0, "conversions": 0}
    out = []
    for r in rows:
        x = {**base, **r}
        x["date"] = d(x["date"])
        out.append((file_name, arrived, *[x[c] for c in CSV_COLUMNS]))
    schema = "file_name string, arrived_at timestamp, date date, platform string, account string, campaign string, " \
             "country string, device string, spend double, clicks bigint, impressions bigint, conversions bigint"
    return spark.createDataFrame(out, schema)


def triples(df):
    return sorted(((r.date, r.country, r.spend) for r in df.collect()), key=repr)


def test_upsert_cases(spark):
    stored = raw_rows(spark, [
        {"date": "2025-07-01", "country": "US", "spend": 1.0},
        {"date": "2025-07-01", "country": "US", "spend": 2.0},
        {"date": "2025-07-01", "country": "MX", "spend": 3.0},
        {"date": "2025-07-02", "country": None, "spend": 4.0},
        {"date": "2025-07-03", "country": "US", "spend": 5.0},
        {"date": "2025-07-04", "country": "US", "spend": 6.0},
        {"date": None, "country": "US", "spend": 7.0},
    ])
    batch = batch_rows(spark, [
        {"date": "2025-07-01", "country": "US", "spend": 10.0},
        {"date": "2025-07-02", "country": "", "spend": 20.0},
        {"date": "2025-07-03", "country": "US", "spend": 30.0},
        {"date": "2025-07-03", "country": "US", "spend": 30.0},
        {"date": "2025-07-05", "country": "US", "spend": 40.0},
        {"date": None, "country": "US", "spend": 50.0},
    ])
    got = triples(upsert.replace_by_key(stored, batch, LOAD_TS))
    want = sorted([
        (d("2025-07-01"), "US", 10.0), (d("2025-07-01"), "MX", 3.0), (d("2025-07-02"), "", 20.0),
        (d("2025-07-03"), "US", 30.0), (d("2025-07-03"), "US", 30.0), (d("2025-07-04"), "US", 6.0),
        (d("2025-07-05"), "US", 40.0), (None, "US", 7.0), (None, "US", 50.0),
    ], key=repr)
    assert got == want
    lineage = {(r.spend, r.source_file_name, r.load_date) for r in upsert.replace_by_key(stored, batch, LOAD_TS).collect()}
    assert (3.0, "stored.csv", dt.datetime(2025, 7, 5, 6, 0)) in lineage and (40.0, "batch.csv", LOAD_TS) in lineage


def test_case_and_space_variants_do_not_match(spark):
    stored = raw_rows(spark, [{"date": "2025-07-01", "platform": "Search", "spend": 1.0},
                              {"date": "2025-07-01", "platform": "search ", "spend": 2.0}])
    batch = batch_rows(spark, [{"date": "2025-07-01", "platform": "search", "spend": 9.0}])
    assert upsert.anti_join_keys(stored, batch).count() == 2


# ---- one-file-at-a-time model ---------------------------------------------------

def model_key(r):
    return (r["date"], *[r[c] if r[c] is not None else "" for c in DIMENSIONS])


def model_apply(stored, files):
    """Apply files one after another in arrival order (plain Python)."""
    table = list(stored)
    for (arrived, name), rows in sorted(files.items()):
        keys = {model_key(r) for r in rows if r["date"] is not None}
        table = [r for r in table if r["date"] is None or model_key(r) not in keys]
        table += [{**r, "source_file_name": name} for r in rows]
    return table


def random_case(seed):
    rnd = random.Random(seed)
    dates = [None, "2025-07-01", "2025-07-02", "2025-07-03"]
    countries = [None, "", "US", "us", "US "]

    def row():
        return {"date": rnd.choice(dates), "country": rnd.choice(countries), "platform": rnd.choice(["search", None, "Search"]),
                "account": "A", "campaign": "c1", "device": "mobile",
                "spend": rnd.choice([None, 0.0, -1.5, float(rnd.randint(1, 50))]), "conversions": rnd.randint(0, 3)}

    stored = [row() for _ in range(rnd.randint(0, 12))]
    files = {}
    for i in range(rnd.randint(1, 5)):
        arrived = dt.datetime(2025, 7, 10, rnd.choice([8, 9]), 0)
        name = f"f{i}.csv"
        files[(arrived, name)] = [row() for _ in range(rnd.randint(1, 6))]
    return stored, files


def spark_case(spark, stored, files):
    s = raw_rows(spark, [{**r, "date": r["date"]} for r in stored])
    b = None
    for (arrived, name), rows in files.items():
        part = batch_rows(spark, rows, name, arrived)
        b = part if b is None else b.unionByName(part)
    return s, b


def bag(rows):
    return sorted(
        ((r["date"] if not isinstance(r["date"], str) else d(r["date"]), r["platform"], r["country"], r["spend"],
          r["conversions"], r["source_file_name"]) for r in rows), key=repr)


def bag_df(df):
    return bag([r.asDict() for r in df.collect()])


@pytest.mark.parametrize("seed", range(8))
def test_replay_equals_one_file_at_a_time(spark, seed):
    stored, files = random_case(seed)
    want = bag(model_apply([{**r, "source_file_name": "stored.csv"} for r in stored], files))
    s, b = spark_case(spark, stored, files)
    assert bag_df(upsert.replay_deliveries(s, b, LOAD_TS)) == want


def model_impact(stored, files):
    """Per date: before/after sums and rows removed/added while applying files in order."""
    table = list(stored)
    removed, added = {}, {}
    for (arrived, name), rows in sorted(files.items()):
        keys = {model_key(r) for r in rows if r["date"] is not None}
        for r in table:
            if r["date"] is not None and model_key(r) in keys:
                removed[r["date"]] = removed.get(r["date"], 0) + 1
        table = [r for r in table if r["date"] is None or model_key(r) not in keys]
        for r in rows:
            if r["date"] is not None:
                added[r["date"]] = added.get(r["date"], 0) + 1
        table += rows

    def sums(rows):
        out = {}
        for r in rows:
            if r["date"] is not None:
                s, c = out.get(r["date"], (0.0, 0))
                out[r["date"]] = (s + (r["spend"] or 0.0), c + (r["conversions"] or 0))
        return out

    before, after = sums(stored), sums(table)
    return {
        dt_: (before.get(dt_, (0.0, 0)), after.get(dt_, (0.0, 0)), removed.get(dt_, 0), added.get(dt_, 0))
        for dt_ in set(before) | set(after)
    }


@pytest.mark.parametrize("seed", range(6))
def test_restatement_impact_equals_the_model(spark, seed):
    stored, files = random_case(200 + seed)
    want = model_impact(stored, files)
    s, b = spark_case(spark, stored, files)
    got = {r.date.isoformat(): r for r in upsert.restatement_impact(s, b).collect()}
    assert set(got) == set(want)
    for day, ((sb, cb), (sa, ca), rem, add) in want.items():
        r = got[day]
        assert r.spend_before == pytest.approx(sb) and r.conv_before == cb
        assert r.spend_after == pytest.approx(sa) and r.conv_after == ca
        assert (r.rows_removed, r.rows_added, r.changed) == (rem, add, rem > 0 or add > 0)
        assert r.spend_change == pytest.approx(sa - sb)
