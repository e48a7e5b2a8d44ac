"""Approximate summaries stay within their promised error of exact answers."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from verdant.plans import jobs
from verdant.plans import readings as R


def test_quantiles_within_rank_bound(spark, small_dir):
    approx = {(r["location"], r["day"]): r for r in jobs.soil_quantiles_daily(spark, small_dir).collect()}
    values = defaultdict(lambda: ([], []))
    for r in R.enriched(spark, small_dir).filter(F.col("location").isNotNull()).collect():
        key = (r["location"], r["event_ts"].date())
        for i, c in enumerate(("soil_temperature_c", "soil_humidity_percent")):
            if r[c] is not None:
                values[key][i].append(r[c])
    assert set(approx) == {k for k, v in values.items() if v[0] or v[1]}
    for key, (temps, hums) in values.items():
        row = approx[key]
        for vals, name in ((temps, "soil_temp"), (hums, "soil_humidity")):
            vals = sorted(vals)
            for q, col in ((0.5, f"p50_{name}"), (0.95, f"p95_{name}")):
                if not vals:
                    assert row[col] is None
                    continue
                target = math.ceil(q * len(vals))
                ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
                assert any(abs(rk - target) <= 0.01 * len(vals) for rk in ranks)


def test_active_sites_exact_for_small_counts(spark, small_dir):
    got = {r["hour_start"]: (r["readings"], r["sites"]) for r in jobs.active_sites_hourly_estimate(spark, small_dir).collect()}
    exact = defaultdict(lambda: [0, set()])
    for r in R.readings(spark, small_dir).filter(F.col("location").isNotNull()).collect():
        h = r["event_ts"].replace(minute=0, second=0, microsecond=0)
        exact[h][0] += 1
        exact[h][1].add(r["location"])
    assert got == {h: (n, len(s)) for h, (n, s) in exact.items()}
