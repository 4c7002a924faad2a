import datetime as dt
import re

import pandas as pd
from pyspark.sql import functions as F

from contrail.plans import tasks, timeseries
from contrail.sources.sensors import LINE_PATTERN

UTC = dt.timezone.utc


def _points_by_hand(sf):
    raw = pd.read_parquet(f"{sf}/sensor_line.parquet")
    points = {}
    for pos, r in enumerate(raw.itertuples()):
        m = re.match(LINE_PATTERN, r.line or "")
        if not m:
            continue
        tags = ",".join(sorted((t for t in m.group(2).split(",") if t), key=lambda t: (t.split("=")[0], t)))
        if m.group(5):
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(m.group(5)) // 1000)
        else:
            ts = r.received_at.to_pydatetime().astimezone(UTC).replace(tzinfo=None)
        points[(m.group(1), tags, m.group(3), ts)] = float(m.group(4))
    return points


def test_parsed_points_match_a_line_by_line_parse(spark, sf):
    want = _points_by_hand(sf)
    got = {(r.measurement, r.tags, r.field, r.ts.replace(tzinfo=None)): r.value
           for r in timeseries.parse_sensor_lines(spark, sf).collect()}
    assert got == want
    bad = timeseries.malformed_sensor_lines(spark, sf).collect()
    assert bad and all(not re.match(LINE_PATTERN, r.line or "") for r in bad)


def test_series_aggregates_match_points(spark, sf):
    pts = pd.DataFrame([(*k, v) for k, v in _points_by_hand(sf).items()],
                       columns=["measurement", "tags", "field", "ts", "value"])
    means = pts.groupby(["measurement", "tags", "field"]).value.agg(["mean", "count"])
    for r in timeseries.series_mean(spark, sf).collect():
        m, c = means.loc[(r.measurement, r.tags, r.field)]
        assert r.points == c and abs(r.mean_value - m) < 1e-9
    for r in timeseries.series_max(spark, sf).collect():
        grp = pts[(pts.measurement == r.measurement) & (pts.tags == r.tags) & (pts.field == r.field)]
        top = grp[grp.value == grp.value.max()].ts.min()
        assert r.value == grp.value.max() and r.ts.replace(tzinfo=None) == top


def test_window_means_are_clipped_at_range_end(spark, sf):
    rows = timeseries.series_window_mean(spark, sf, "2025-07-01T00:00:00Z", "2025-07-01T00:10:00Z").collect()
    assert all(r.ts.replace(tzinfo=None) == dt.datetime(2025, 7, 1, 0, 10) for r in rows)


def _final_states_by_hand(sf):
    bookings = pd.read_parquet(f"{sf}/booking.parquet")
    outs = pd.read_parquet(f"{sf}/task_outcome.parquet").drop_duplicates("outcome_id")
    state = {}
    for b in bookings.itertuples():
        t = b.booking_date.to_pydatetime()
        state[b.id] = ["Ready", 0, t, t]
    outs = outs[outs.task_id.isin(state)].sort_values(["reported_at", "outcome_id"])
    for o in outs.itertuples():
        s = state[o.task_id]
        if s[0] in ("Completed", "Failed"):
            continue
        at = o.reported_at.to_pydatetime()
        if o.succeeded:
            s[0] = "Completed"
        else:
            s[1] += 1
            if s[1] >= 3:
                s[0] = "Failed"
            else:
                s[0] = "Ready"
                s[2] = at + dt.timedelta(minutes=5 * 2 ** (s[1] - 1))
        s[3] = at
    return state


def test_task_states_match_a_sequential_replay(spark, sf):
    want = _final_states_by_hand(sf)
    got = tasks.task_final_state(spark, sf).collect()
    assert len(got) == len(want)
    for r in got:
        s = want[r.task_id]
        assert (r.status, r.attempts) == (s[0], s[1]), r
        assert r.scheduled_at.astimezone(UTC) == s[2].astimezone(UTC)
        assert r.updated_at.astimezone(UTC) == s[3].astimezone(UTC)


def test_claim_marks_running(spark, sf):
    state = tasks.task_final_state(spark, sf)
    picked, table = tasks.claim(state, "2025-12-31T00:00:00Z", 5, "worker-9")
    ids = [r.task_id for r in picked.orderBy("rank_no").collect()]
    assert len(ids) == 5
    marked = table.where(F.col("status") == "Running").select("task_id").collect()
    assert sorted(r.task_id for r in marked) == sorted(ids)
