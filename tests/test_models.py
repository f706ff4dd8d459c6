"""Model jobs against direct numpy computations on rows built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from voltaic.operators import analytics, modeling
from voltaic.schemas import READINGS


def _rows():
    rnd = random.Random(7)
    rows = []
    rid = 0
    for meter in range(1, 13):
        shape = [1.0 + math.sin((h + meter) / 3.0) * (meter % 4) / 4.0 for h in range(24)]
        for day in range(3):
            for h in range(24):
                if meter == 12 and h == 5:
                    continue  # a meter missing one hour is not eligible for clustering
                for m in range(0, 60, 20):
                    rid += 1
                    s1, s2, s3 = rnd.randint(0, 30), rnd.randint(0, 5), rnd.choice([0, 17, 18])
                    if meter == 11:
                        s2 = 0  # a constant column: rank-deficient design
                    p = shape[h] + 0.01 * s1 + 0.02 * s2 + 0.005 * s3 + rnd.gauss(0, 0.05)
                    ts = dt.datetime(2007, 1, 1 + day, h, m)
                    rows.append((rid, meter, ts, round(max(p, 0.0), 3), 240.0, float(s1), float(s2), float(s3)))
    rows.append((rid + 1, 3, dt.datetime(2007, 1, 1, 0, 0), float("nan"), 240.0, 0.0, 0.0, 0.0))
    return rows


@pytest.fixture(scope="module")
def data(spark):
    return spark.createDataFrame(_rows(), READINGS).cache()


def _profiles(rows):
    sums = {}
    for _, meter, ts, p, *_rest in rows:
        s = sums.setdefault(meter, {}).setdefault(ts.hour, [0.0, 0])
        s[0] += p
        s[1] += 1
    out = {}
    for meter, hours in sums.items():
        if len(hours) != 24:
            continue
        means = np.array([hours[h][0] / hours[h][1] for h in range(24)])
        if not np.all(np.isfinite(means)) or means.sum() <= 0:
            continue
        out[meter] = means / means.sum()
    return out


def test_load_profile_clusters_match_lloyd(spark, data):
    prof = _profiles(_rows())
    ids = sorted(prof)
    x = np.array([prof[i] for i in ids])
    centres = x[:4].copy()
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and np.array_equal(new, assign):
            break
        assign = new
        for k in range(4):
            if np.any(assign == k):
                centres[k] = x[assign == k].mean(axis=0)
    got = {r.meter_id: r.cluster for r in modeling.load_profile_clusters(spark, data).collect()}
    assert got == {i: int(a) for i, a in zip(ids, assign)}


def test_submeter_fit_matches_least_squares(data):
    rows = [r for r in _rows() if math.isfinite(r[3])]
    got = {r.meter_id: r for r in modeling.submeter_power_fit(data).collect()}
    assert 11 not in got
    for meter in range(1, 11):
        sub = np.array([[1.0, r[5], r[6], r[7]] for r in rows if r[1] == meter])
        y = np.array([r[3] for r in rows if r[1] == meter])
        coef, *_ = np.linalg.lstsq(sub, y, rcond=None)
        resid = y - sub @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        g = got[meter]
        assert np.allclose([g.intercept, g.b1, g.b2, g.b3], coef, rtol=1e-6, atol=1e-9)
        assert g.rows == len(y) and math.isclose(g.r2, r2, rel_tol=1e-6)


def test_quantiles_are_close_in_rank(data):
    rows = [r for r in _rows() if math.isfinite(r[3])]
    for r in analytics.approx_power_quantiles(data).collect():
        vals = sorted(x[3] for x in rows if x[1] == r.meter_id)
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_meters_per_day(data):
    rows = _rows()
    exact = {}
    for r in rows:
        exact.setdefault(r[2].date(), set()).add(r[1])
    got = {r.day: r for r in analytics.approx_meters_per_day(data).collect()}
    for day, meters in exact.items():
        assert abs(got[day].meters_estimate - len(meters)) <= 0.05 * len(meters)
        assert got[day].readings == sum(1 for r in rows if r[2].date() == day)


def test_forecast_fades_with_age_but_keeps_old_days(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2007, 1, 1), 9.0, 100), (1, dt.date(2007, 1, 15), 3.0, 100), (1, dt.date(2007, 1, 29), 2.0, 50)] + [(2, dt.date(2007, 1, 1), float("nan"), 10)],
        "meter_id long, day date, avg_power double, samples long",
    )
    got = {r.meter_id: r for r in modeling.daily_energy_forecast(daily).collect()}
    assert set(got) == {1}
    assert got[1].forecast_day == dt.date(2007, 1, 30)
    # Weights 25, 50 and 50: (225 + 150 + 100) / 125.
    assert got[1].basis_days == 3 and got[1].avg_power == pytest.approx(3.8)
    assert got[1].energy_kwh == pytest.approx(91.2)
    past = {r.day.day: r for r in modeling.forecast_backtest(daily).collect()}
    assert {d: (r.actual_power, r.last_power) for d, r in past.items()} == {15: (3.0, 9.0), 29: (2.0, 3.0)}
    assert past[15].forecast_power == pytest.approx(9) and past[29].forecast_power == pytest.approx(5)


def test_baseload_is_a_night_percentile(data):
    rows = [r for r in _rows() if math.isfinite(r[3]) and r[2].hour < 5]
    for r in analytics.meter_baseload(data).collect():
        vals = sorted(x[3] for x in rows if x[1] == r.meter_id)
        n = len(vals)
        assert r.night_readings == n
        ranks = [i + 1 for i, x in enumerate(vals) if x == r.baseload_kw]
        assert ranks and min(abs(k - 0.1 * n) for k in ranks) <= 0.01 * n + 1
