"""Row histories against deliveries replayed one at a time; all deliveries are made up for the tests."""

import datetime as dt
import os
import random

from adkpi.operators import upsert
from adkpi.operators.history import HISTORY_COLUMNS, row_history, rows_at
from adkpi.plans import ingest
from adkpi.schema import CSV_COLUMNS
from tests.helpers import raw_rows

T0 = dt.datetime(2025, 10, 1)


def values(df):
    return sorted(str(tuple(r)) for r in df.select(*CSV_COLUMNS, "source_file_name").collect())


def test_any_earlier_state_equals_a_replay(spark):
    rng = random.Random(12)
    draw = lambda: {
        "date": rng.choice([None, "2025-07-01", "2025-07-02"]), "country": rng.choice([None, "", "US"]),
        "campaign": rng.choice(["c1", "c1 "]), "spend": float(rng.randint(0, 3)),
    }
    stored = raw_rows(spark, [draw() for _ in range(25)])
    # Two files arrive at the same time; their names decide.
    arrivals = {"b.csv": 1, "a.csv": 1, "c.csv": 3, "d.csv": 2, "e.csv": 5}
    added = [{**draw(), "source_file_name": f, "load_date": T0 + dt.timedelta(hours=h)} for f, h in arrivals.items() for _ in range(rng.randint(3, 8))]
    batch = raw_rows(spark, added).withColumnsRenamed({"source_file_name": "file_name", "load_date": "arrived_at"}).cache()
    history = row_history(stored, batch).cache()
    assert history.columns == HISTORY_COLUMNS and history.count() == 25 + len(added)

    state = stored
    order = sorted(arrivals, key=lambda f: (arrivals[f], f))
    for i, file in enumerate(order):
        loaded = upsert.replace_by_key(state, batch.where(batch.file_name == file), T0)
        state = spark.createDataFrame(loaded.collect(), stored.schema)
        if i + 1 == len(order) or arrivals[order[i + 1]] > arrivals[file]:
            assert values(rows_at(history, T0 + dt.timedelta(hours=arrivals[file], minutes=1))) == values(state)
    assert values(rows_at(history)) == values(state)
    assert history.where("(valid_to is null) <> (replaced_by is null)").count() == 0


def test_rows_left_are_those_of_the_recurring_load(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        found = ingest.spend_row_history(spark, folder)
        assert values(rows_at(found)) == values(
            upsert.replay_deliveries(ingest.tables.ads_spend_raw(spark, folder), ingest.landing.typed_rows(ingest.tables.spend_csv_lines(spark, folder)), T0)
        )
