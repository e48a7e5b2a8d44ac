"""Pane-merged sliding statistics equal per-window aggregation, edge cases included."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from verdant.operators.windows import pane_aggregate, window_aggregate

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def test_panes_match_window_expansion(spark):
    rnd = random.Random(5)
    # Made-up readings: a constant site, a single-reading site, a noisy site with NULLs.
    rows = [("flat", T0 + dt.timedelta(seconds=5 * i), 20.0) for i in range(40)]
    rows += [("lone", T0, 3.0)]
    rows += [("noisy", T0 + dt.timedelta(seconds=rnd.randint(0, 900)), rnd.choice([None, rnd.uniform(10, 40)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "location string, event_ts timestamp, v double")
    spec = {"avg_v": ("avg", "v"), "std_v": ("std", "v"), "n": ("rows", None)}
    panes = {(r.window_start, r.location): r for r in pane_aggregate(df, spec, "5 minutes", "1 minute").collect()}
    direct = window_aggregate(
        df, {"avg_v": F.avg("v"), "std_v": F.stddev_samp("v"), "n": F.count(F.lit(1))}, "5 minutes", "1 minute"
    )
    direct = {(r.window_start, r.location): r for r in direct.collect()}
    assert panes.keys() == direct.keys()
    for key, want in direct.items():
        got = panes[key]
        assert got.n == want.n
        for c in ("avg_v", "std_v"):
            if want[c] is None:
                assert got[c] is None
            else:
                assert math.isclose(got[c], want[c], rel_tol=1e-9, abs_tol=1e-9)
    assert all(r.std_v == 0.0 for k, r in panes.items() if k[1] == "flat" and r.n > 1)
    assert all(r.std_v is None for k, r in panes.items() if k[1] == "lone")
