"""Ingest jobs on the shipped tables, against a plain-Python parse and replay.

The expected results come from Python's csv module and simple type rules,
and from applying deliveries one at a time in arrival order, so they share
no code with the Spark jobs.
"""

import csv
import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adkpi.plans import ingest
from adkpi.schema import CSV_COLUMNS, DIMENSIONS
from adkpi.sources import tables
from adkpi.streaming import jobs as streaming

MISSING = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
           "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def py_date(text):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", text):
        y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        m, d, y = (int(x) for x in text.split("/"))
    else:
        raise ValueError(text)
    return dt.date(y, m, d)


def py_number(text):
    if set(text) - set("0123456789+-.eE"):
        raise ValueError(text)
    return Decimal(text)


def py_spend(text):
    value = float(py_number(text))
    if value in (float("inf"), float("-inf")):
        raise ValueError(text)
    return value


def py_count(text):
    value = py_number(text)
    if value != value.to_integral_value():
        raise ValueError(text)
    return int(value)


def py_parse(line):
    """(typed row dict, bad field names) for one data line."""
    fields = next(csv.reader([line]))
    if len(fields) != 10:
        return None, ["fields"]
    vals = dict(zip(CSV_COLUMNS, [None if f in MISSING else f for f in fields]))
    bad, row = [], dict(vals)
    for name, fn in [("date", py_date), ("spend", py_spend), ("clicks", py_count), ("impressions", py_count),
                     ("conversions", py_count)]:
        if vals[name] is not None:
            try:
                row[name] = fn(vals[name])
            except ValueError:
                bad.append(name)
    for c in ("clicks", "impressions", "conversions"):
        if row[c] is None:
            row[c] = 0
    return row, bad


def py_landing(lines):
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {"arrived": r.arrived_at, "lines": []})["lines"].append((r.line_no, r.line))
    out = {}
    for name, f in files.items():
        rows, first_bad, data = [], None, 0
        for no, line in sorted(f["lines"]):
            if no == 1 or line == "":
                continue
            data += 1
            row, bad = py_parse(line)
            if bad and first_bad is None:
                first_bad = (no, bad[0])
            if not bad:
                rows.append({**row, "line_no": no})
        out[name] = {"arrived": f["arrived"], "lines": len(f["lines"]), "data": data, "first_bad": first_bad,
                     "rows": rows if first_bad is None else []}
    return out


def key(r):
    return (r["date"], *[r[c] if r[c] is not None else "" for c in DIMENSIONS])


def py_replay(stored, landed, one_batch=False):
    table = list(stored)
    order = sorted(landed.items(), key=lambda kv: (kv[1]["arrived"], kv[0]))
    groups = [order] if one_batch else [[x] for x in order]
    for group in groups:
        rows = [{**r, "source_file_name": name} for name, f in group for r in f["rows"]]
        keys = {key(r) for r in rows if r["date"] is not None}
        table = [r for r in table if r["date"] is None or key(r) not in keys]
        table += rows
    return table


def bag(rows):
    cols = [*CSV_COLUMNS, "source_file_name"]
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def landed(spark, folder):
    return py_landing(tables.spend_csv_lines(spark, folder).collect())


@pytest.fixture(scope="module")
def stored(spark, folder):
    return [r.asDict() for r in tables.ads_spend_raw(spark, folder).collect()]


def test_csv_scan_and_reports(spark, folder, landed):
    want = sorted((name, r["line_no"], *[r[c] for c in CSV_COLUMNS]) for name, f in landed.items() for r in f["rows"])
    got = sorted(tuple(r) for r in ingest.csv_scan(spark, folder).collect())
    assert got == want
    rep = {r.file_name: r for r in ingest.landing_file_report(spark, folder).collect()}
    assert set(rep) == set(landed)
    for name, f in landed.items():
        r = rep[name]
        assert (r.lines, r.data_rows, r.valid) == (f["lines"], f["data"], f["first_bad"] is None)
        assert (r.first_bad_line, r.bad_field) == (f["first_bad"] or (None, None))
    streamed = {r.file_name: tuple(r) for r in streaming.streaming_file_validation(spark, folder).collect()}
    assert streamed == {k: tuple(v) for k, v in rep.items()}


def test_delivery_volume_by_hour(spark, folder, landed):
    want = {}
    for f in landed.values():
        hour = f["arrived"].replace(minute=0, second=0, microsecond=0)
        files, lines, rej = want.get(hour, (0, 0, 0))
        want[hour] = (files + 1, lines + f["data"], rej + (f["first_bad"] is not None))
    got = {r.window_start: (r.files, r.data_lines, r.rejected_files) for r in streaming.delivery_volume_by_hour(spark, folder).collect()}
    assert got == want


def test_incremental_ingest_equals_replay(spark, folder, landed, stored):
    result = streaming.incremental_ingest(spark, folder)
    assert bag(r.asDict() for r in result.collect()) == bag(py_replay(stored, landed))
    loads = result.where(F.col("source_file_name") != "ads_spend.csv").groupBy("source_file_name").agg(
        F.count_distinct("load_date").alias("n")
    )
    assert loads.where("n != 1").count() == 0


def test_rebuild_from_landing_equals_replay(spark, folder, landed):
    got = ingest.rebuild_from_landing(spark, folder).collect()
    assert bag(r.asDict() for r in got) == bag(py_replay([], landed))


def test_upsert_by_key_one_batch(spark, folder, landed, stored):
    got = ingest.upsert_by_key(spark, folder).collect()
    assert bag(r.asDict() for r in got) == bag(py_replay(stored, landed, one_batch=True))
    assert len({r.load_date for r in got if r.source_file_name in landed}) == 1


def test_append_batch(spark, folder, landed, stored):
    got = ingest.append_batch(spark, folder)
    added = [{**r, "source_file_name": n} for n, f in landed.items() for r in f["rows"]]
    assert bag(r.asDict() for r in got.collect()) == bag(stored + added)


def test_ingest_delivery_and_change_summary(spark, folder, landed, stored):
    first = min(landed, key=lambda n: (landed[n]["arrived"], n))
    got = ingest.ingest_delivery(spark, folder).collect()
    assert bag(r.asDict() for r in got) == bag(py_replay(stored, {first: landed[first]}))
    rows = landed[first]["rows"]
    want = {}
    for r in rows:
        k = key(r) if r["date"] is not None else (None, *[r[c] if r[c] is not None else "" for c in DIMENSIONS])
        n, s = want.get(k, (0, 0.0))
        want[k] = (n + 1, s + (r["spend"] or 0.0))
    removed = {}
    for r in stored:
        if r["date"] is not None and key(r) in want:
            n, s = removed.get(key(r), (0, 0.0))
            removed[key(r)] = (n + 1, s + (r["spend"] or 0.0))
    got_cs = {tuple(r)[:6]: r for r in ingest.ingest_change_summary(spark, folder).collect()}
    assert set(got_cs) == set(want)
    for k, (n, s) in want.items():
        rn, rs = removed.get(k, (0, 0.0))
        r = got_cs[k]
        assert (r.added_rows, r.removed_rows) == (n, rn)
        assert r.added_spend == pytest.approx(s) and r.removed_spend == pytest.approx(rs)
        assert r.spend_change == pytest.approx(s - rs)


def test_streaming_kpi_daily_equals_replayed_kpis(spark, folder, landed, stored):
    want = {}
    for r in py_replay(stored, landed):
        s, c = want.get(r["date"], (None, None))
        if r["spend"] is not None:
            s = (s or 0.0) + r["spend"]
        if r["conversions"] is not None:
            c = (c or 0) + r["conversions"]
        want[r["date"]] = (s, c)
    got = {r.date: r for r in streaming.streaming_kpi_daily(spark, folder).collect()}
    assert set(got) == set(want)
    for day, (s, c) in want.items():
        assert got[day].spend == (None if s is None else pytest.approx(s)) and got[day].conversions == c


def test_resent_deliveries(spark, folder, data_root):
    lines = tables.spend_csv_lines(spark, folder).collect()
    files = {}
    for r in lines:
        f = files.setdefault(r.file_name, {"arrived": r.arrived_at, "data": []})
        if r.line_no > 1 and r.line != "":
            f["data"].append(r.line)
    order = sorted((f["arrived"], name) for name, f in files.items() if f["data"])
    seen_lines, seen_keys, want = {}, {}, {}
    for arrived, name in order:
        data = files[name]["data"]
        lines_fp = tuple(sorted(data))
        keys_fp = tuple(sorted(",".join(next(csv.reader([x]))[:6]) for x in data))
        if lines_fp in seen_lines:
            want[name] = ("copy", seen_lines[lines_fp])
        elif keys_fp in seen_keys:
            want[name] = ("correction", seen_keys[keys_fp])
        seen_lines.setdefault(lines_fp, name)
        seen_keys.setdefault(keys_fp, name)
    got = {r.file_name: (r.kind, r.original_file) for r in ingest.resent_deliveries(spark, folder).collect()}
    assert got == want
