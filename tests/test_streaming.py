"""Streams fed in several files and runs, restarted from their checkpoints, compared
with the batch jobs or a sequential replay."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from contrail.plans import timeseries
from contrail.streaming import sensors


def _write_parts(df_pd: pd.DataFrame, folder: str, groups, start: int = 0):
    """Write each group as its own file, keeping the source table's column types."""
    schema = pa.Schema.from_pandas(df_pd, preserve_index=False)
    os.makedirs(folder, exist_ok=True)
    for i, (_, part) in enumerate(groups):
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False),
                       os.path.join(folder, f"part-{start + i:05d}.parquet"))


def _replay_in_arrival_order(sf):
    bookings = pd.read_parquet(f"{sf}/booking.parquet")
    outs = pd.read_parquet(f"{sf}/task_outcome.parquet")
    state = {b.id: ["Ready", 0, b.booking_date, b.booking_date] for b in bookings.itertuples()}
    seen = set()
    for o in outs.itertuples():
        if o.task_id not in state or o.outcome_id in seen:
            continue
        seen.add(o.outcome_id)
        s = state[o.task_id]
        if s[0] in ("Completed", "Failed"):
            continue
        if o.succeeded:
            s[0] = "Completed"
        else:
            s[1] += 1
            s[0] = "Failed" if s[1] >= 3 else "Ready"
            if s[1] < 3:
                s[2] = o.reported_at + pd.Timedelta(minutes=5 * 2 ** (s[1] - 1))
        s[3] = o.reported_at
    return state


def test_window_stream_equals_batch_windows(spark, sf):
    got = sensors.stream_window_mean(spark, sf)
    points = timeseries.sensor_points(spark, sf)
    want = timeseries.window_means(points)
    g = {(r.measurement, r.tags, r.field, r.ts): r.mean_value for r in got.collect()}
    w = {(r.measurement, r.tags, r.field, r.ts): r.mean_value for r in want.collect()}
    assert g.keys() == w.keys()
    assert all(abs(g[k] - w[k]) < 1e-9 for k in g)
