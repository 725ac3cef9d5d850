"""Small tables built by tests."""

import datetime as dt

from adkpi.schema import LINES_SCHEMA, RAW_SCHEMA

LOAD = dt.datetime(2025, 7, 5, 6, 0, 0)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def raw_rows(spark, rows):
    """rows: dicts with any of the twelve columns; the rest default."""
    base = {
        "date": None, "platform": "search", "account": "A", "campaign": "c1", "country": "US",
        "device": "mobile", "spend": None, "clicks": 0, "impressions": 0, "conversions": 0,
        "load_date": LOAD, "source_file_name": "stored.csv",
    }
    out = []
    for r in rows:
        x = {**base, **r}
        x["date"] = d(x["date"]) if isinstance(x["date"], str) else x["date"]
        out.append(tuple(x[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


def lines_of(spark, files):
    """files: (file_name, arrived_at, [line, ...]) -> spend_csv_lines rows."""
    rows = []
    for name, arrived, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((name, arrived, i, line))
    return spark.createDataFrame(rows, LINES_SCHEMA)
