"""Exact round trip: rows written by a CSV writer parse back to the same values."""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adkpi.sources import landing
from tests.helpers import lines_of

MISSING = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
           "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}

text = st.text(
    alphabet=st.sampled_from(list('ab Z,"é漢😀-_.')), min_size=0, max_size=12
) | st.sampled_from(["NA", "", " US", "search ", 'c "x", y', "N/A"])
row = st.tuples(
    st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)),
    text, text, text, text, text,
    st.one_of(st.none(), st.integers(-100000, 100000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(0, 10**6)),
    st.one_of(st.none(), st.integers(0, 10**9)),
    st.one_of(st.none(), st.integers(0, 1000)),
)


def write_line(values, quote_all):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="").writerow(
        ["" if v is None else v for v in values]
    )
    return buf.getvalue()


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=20), quote_all=st.booleans())
def test_written_rows_parse_back(spark, rows, quote_all):
    lines = ["header"] + [write_line([r[0].isoformat(), *r[1:6], *(None if v is None else str(v) for v in r[6:])], quote_all) for r in rows]
    got = sorted(landing.csv_scan(lines_of(spark, [("f.csv", dt.datetime(2025, 1, 1), lines)])).collect(), key=lambda r: r.line_no)
    assert len(got) == len(rows)
    for g, r in zip(got, rows):
        dims = [None if v in MISSING else v for v in r[1:6]]
        assert (g.date, g.platform, g.account, g.campaign, g.country, g.device) == (r[0], *dims)
        assert g.spend == r[6]
        assert (g.clicks, g.impressions, g.conversions) == tuple(0 if v is None else v for v in r[7:])
