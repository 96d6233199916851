import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rtspark.operators import posterior as O
from rtspark.plans import fits as P
from rtspark.sources import tables
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _draws(folder):
    rows = duckdb.sql(f"SELECT job_id, task_id, _chain, _iteration, _variable, value "
                      f"FROM '{folder}/posterior_draws.parquet'").fetchall()
    out = defaultdict(list)
    for job, task, chain, it, var, value in rows:
        out[(job, task, var)].append((chain, it, np.array([np.nan if v is None else v for v in value], float)))
    return out


def _close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_long_draws_and_date_map(spark, folder):
    con = duck(folder)
    assert_same(P.long_posterior_draws(spark, folder), con, P.LONG_POSTERIOR_DRAWS_SQL)
    assert_same(P.posterior_date_map(spark, folder), con, P.POSTERIOR_DATE_MAP_SQL)


def test_exact_quantiles(spark, folder):
    draws = _draws(folder)
    got = {}
    for r in P.posterior_quantile_summaries(spark, folder).collect():
        if r._width is not None:
            got[(r.task_id, r._variable, r.time, r._width)] = (r.value, r._lower, r._upper)
    names = {"reports": "expected_nowcast_cases", "imputed_reports": "pp_nowcast_cases",
             "obs_reports": "expected_obs_cases", "R": "Rt", "r": "growth_rate"}
    checked = 0
    for (job, task, var), items in draws.items():
        if var not in names:
            continue
        mat = np.array([v for _, _, v in items])
        for t in range(mat.shape[1]):
            col = mat[:, t][~np.isnan(mat[:, t])]
            for w in (0.5, 0.95):
                key = (task, names[var], t + 1, w)
                if key not in got:
                    continue
                want = (None, None, None) if col.size == 0 else (
                    float(np.quantile(col, 0.5)), float(np.quantile(col, (1 - w) / 2)), float(np.quantile(col, (1 + w) / 2)))
                assert all(_close(a, b) for a, b in zip(got[key], want)), (key, got[key], want)
                checked += 1
    assert checked > 0


def test_approx_quantiles_within_rank_error(spark, folder):
    draws = _draws(folder)
    names = {"expected_nowcast_cases": "reports", "pp_nowcast_cases": "imputed_reports",
             "expected_obs_cases": "obs_reports", "Rt": "R", "growth_rate": "r"}
    for r in P.approx_quantile_summaries(spark, folder).collect():
        if r._width is None or r.value is None:
            continue
        items = draws[(r.job_id, r.task_id, names[r._variable])]
        col = np.array([v[r.time - 1] for _, _, v in items])
        col = col[~np.isnan(col)]
        for p, v in ((0.5, r.value), ((1 - r._width) / 2, r._lower), ((1 + r._width) / 2, r._upper)):
            assert (col < v).mean() <= p + 0.01 and (col > v).mean() <= 1 - p + 0.01


def _rhat(chains):
    n = min(len(c) for c in chains) // 2
    if n < 2 or any(np.isnan(c).any() for c in chains):
        return None
    halves = []
    for c in chains:
        halves += [c[:n], c[len(c) - n:]]
    w = np.mean([0.0 if np.ptp(h) == 0 else np.var(h, ddof=1) for h in halves])
    b = np.var([np.mean(h) for h in halves], ddof=1)
    if w == 0:
        return None
    return float(np.sqrt(((n - 1) / n * w + b) / w))


def test_split_rhat(spark, folder):
    draws = _draws(folder)
    got = {(r.task_id, r._variable, r.time): r.rhat for r in P.split_rhat(spark, folder).collect()}
    for (job, task, var), items in draws.items():
        by_chain = defaultdict(list)
        for chain, it, v in sorted(items, key=lambda x: (x[0], x[1])):
            by_chain[chain].append(v)
        length = len(items[0][2])
        for t in range(length):
            chains = [np.array([v[t] for v in vs]) for vs in by_chain.values()]
            assert _close(got[(task, var, t + 1)], _rhat(chains), 1e-9), (task, var, t)


def test_renewal_quantities(spark, folder):
    draws = _draws(folder)
    params = {r.task_id: r for r in P._task_parameters(spark, folder).collect()}
    inf = {(r.task_id, r._chain, r._iteration, r.time): (r.infectiousness, r.rt)
           for r in P.infectiousness_and_rt(spark, folder).collect()}
    now = {(r.task_id, r._chain, r._iteration, r.time): r.expected_nowcast
           for r in P.nowcast_from_infections(spark, folder).collect()}
    growth = {(r.task_id, r._chain, r._iteration, r.time): r.growth_rate
              for r in P.growth_rate_from_infections(spark, folder).collect()}
    checked = 0
    for (job, task, var), items in draws.items():
        if var != "infections":
            continue
        p = params.get(task)
        for chain, it, I in items:
            for t in range(2, len(I) + 1):
                gr = None
                a, b = I[t - 1], I[t - 2]
                if a > 0 and b > 0:
                    gr = math.log(a) - math.log(b)
                assert _close(growth[(task, chain, it, t)], gr)
            if p is not None and p.gi_status == "ok":
                g = p.gi
                for t in range(2, len(I) + 1):
                    lam = sum(g[s] * I[t - s - 1] for s in range(1, len(g)) if t - s >= 1)
                    rt = None if lam == 0 else I[t - 1] / lam
                    got = inf[(task, chain, it, t)]
                    assert _close(got[0], lam) and _close(got[1], rt)
                    checked += 1
            if p is not None and p.delay is not None:
                d = p.delay
                for t in range(1, len(I) + 1):
                    want = sum(d[s] * I[t - s - 1] for s in range(len(d)) if t - s >= 1)
                    assert _close(now[(task, chain, it, t)], want)
    assert checked > 0


def test_forecast(spark, folder):
    draws = _draws(folder)
    params = {r.task_id: r for r in P._task_parameters(spark, folder).collect()}
    horizons = {r.task_id: r.horizon for r in P.labels_of(spark, folder).collect()}
    got = {(r.task_id, r._chain, r._iteration, r.step): r.infections
           for r in P.renewal_forecast(spark, folder).collect()}
    r_last = {}
    for (job, task, var), items in draws.items():
        if var == "R":
            for chain, it, v in items:
                r_last[(task, chain, it)] = v[55]
    n = 0
    for (job, task, var), items in draws.items():
        if var != "infections" or task not in params or params[task].gi_status != "ok":
            continue
        h = horizons.get(task) or 0
        g = params[task].gi
        for chain, it, I in items:
            series = list(I[: len(I) - h])
            for k in range(1, h + 1):
                t = len(series) + 1
                series.append(r_last[(task, chain, it)] * sum(g[s] * series[t - s - 1] for s in range(1, len(g)) if t - s >= 1))
                assert _close(got[(task, chain, it, k)], series[-1])
                n += 1
    assert n == len(got)


def test_headline_and_health(spark, folder):
    draws = _draws(folder)
    heads = {r.task_id: r for r in P.latest_rt_estimates(spark, folder).collect()}
    for (job, task, var), items in draws.items():
        if var != "R":
            continue
        col = np.array([v[55] for _, _, v in items])
        col = col[~np.isnan(col)]
        h = heads[task]
        assert _close(h.rt_median, float(np.quantile(col, 0.5)))
        assert _close(h.rt_lower, float(np.quantile(col, 0.025)))
        assert _close(h.prob_above_one, float((col > 1).mean()))
    trace = duckdb.sql(f"SELECT task_id, _chain, accept_stat, divergent FROM '{folder}/sampler_trace.parquet'").fetchall()
    health = {r.task_id: r for r in P.sampler_health(spark, folder).collect()}
    per_task = defaultdict(list)
    for task, chain, acc, div in trace:
        per_task[task].append((chain, acc, div))
    for task, rows in per_task.items():
        chains = defaultdict(list)
        for chain, acc, div in rows:
            chains[chain].append(acc)
        any_null = any(a is None for _, a, _ in rows)
        want = None if any_null else float(np.mean([np.mean(v) for v in chains.values()]))
        assert _close(health[task].mean_accept_stat, want)
        assert _close(health[task].p_divergent, float(np.mean([bool(d) for _, _, d in rows])))


def test_publish_counts(spark, folder, tmp_path):
    out = {r.task_id: r for r in P.publish(spark, folder, str(tmp_path)).collect()}
    samples = P.posterior_samples(spark, folder).groupBy("task_id").count().collect()
    for r in samples:
        assert out[r.task_id].n_samples == r["count"]
    assert all(r.n_diagnostics in (0, 8) for r in out.values())


def test_release_table_blanks_low_counts(spark, folder):
    rows = P.rt_release_table(spark, folder).collect()
    for r in rows:
        if r.low_case_count_flag:
            assert r.label == "Not Estimated" and r.rt_median is None
        else:
            assert r.label == "Estimated"


@pytest.mark.parametrize("job,sql", [(P.split_rhat, P.SPLIT_RHAT_SQL), (P.high_rhat_share, P.HIGH_RHAT_SHARE_SQL),
                                     (P.growth_rate_from_infections, P.GROWTH_RATE_FROM_INFECTIONS_SQL),
                                     (P.fit_diagnostic_flag, P.FIT_DIAGNOSTIC_FLAG_SQL),
                                     (P.rt_growth_probability, P.RT_GROWTH_PROBABILITY_SQL),
                                     (P.latest_rt_estimates, P.LATEST_RT_ESTIMATES_SQL),
                                     (P.sampler_health, P.SAMPLER_HEALTH_SQL)],
                         ids=["split_rhat", "high_rhat_share", "growth_rate", "diagnostic_flag",
                              "rt_growth_probability", "latest_rt_estimates",
                              "sampler_health"])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_samples_are_dated_draws_and_observations(spark, odd_dir):
    draws, observations = tables.posterior_draws(spark, odd_dir), tables.fit_observations(spark, odd_dir)
    dates = O.date_map(tables.fit_dates(spark, odd_dir))
    columns = ["job_id", "task_id", "time", "_variable", "_chain", "_iteration", "_draw", "value", "reference_date"]
    dated = O.long_draws(draws).join(dates, on=["job_id", "task_id", "_variable", "time"], how="left")
    want = dated.unionByName(O.observation_rows(observations, dates), allowMissingColumns=True).withColumn(
        "_variable", O.standard_name(F.col("_variable"))).select(columns)
    got = P.posterior_samples(spark, odd_dir).select(columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
