import datetime as dt
import json
import re

import duckdb
import pytest

from rtspark.errors import RtError
from rtspark.plans import configs as P
from rtspark.sources import configs as C

REQUIRED = C.REQUIRED_KEYS
SAMPLER = C.SAMPLER_KEYS


def _is_date(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def expected_issues(body):
    """Plain-Python statement of the validation rules."""
    try:
        j = json.loads(body)
    except Exception:
        return False, False, None, None
    if not isinstance(j, dict):
        return False, False, None, None
    missing = [k for k in REQUIRED if k not in j]
    so = j.get("sampler_opts") if isinstance(j.get("sampler_opts"), dict) else {}
    missing += [f"sampler_opts.{k}" for k in SAMPLER if k not in so]
    bad = []
    for k in C.STRING_KEYS:
        if k in j and not isinstance(j[k], str):
            bad.append(k)
    for k in C.DATE_KEYS:
        if k in j and not _is_date(j[k]):
            bad.append(k)
    for k in C.INTEGER_KEYS:
        if k in j and not (isinstance(j[k], int) and not isinstance(j[k], bool)):
            bad.append(k)
    if "quantile_width" in j:
        q = j["quantile_width"]
        if not (isinstance(q, list) and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in q)):
            bad.append("quantile_width")
    if "disease" in j and j["disease"] not in ("COVID-19", "Influenza", "RSV", "test"):
        bad.append("disease")
    missing, bad = sorted(missing), sorted(bad)
    return True, not missing and not bad, missing, bad


GOOD = {
    "job_id": "j", "task_id": "t1", "min_reference_date": "2025-01-01", "max_reference_date": "2025-02-25",
    "disease": "RSV", "geo_value": "CA", "geo_type": "state", "report_date": "2025-02-26",
    "production_date": "2025-02-26", "parameters": {"as_of_date": "2025-02-26T10:00:00",
                                                    "generation_interval": {"path": "gi"},
                                                    "delay_interval": {"path": None},
                                                    "right_truncation": {"path": "rt"}},
    "data": {"path": "d"}, "seed": 7, "horizon": 0, "priors": {"rt": {"mean": 1.0, "sd": 0.2}, "gp": {"alpha_sd": 0.01}},
    "sampler_opts": {"cores": 1, "chains": 2, "iter_warmup": -5, "iter_sampling": 10, "adapt_delta": 0.9,
                     "max_treedepth": 8},
    "config_version": "2", "quantile_width": [0.5, 0.9], "model": "m",
    "low_case_count_thresholds": {"COVID-19": 10, "RSV": 5},
}


def made_up_bodies():
    """Made-up configs for the test: a good one and assorted broken ones."""
    good = json.dumps(GOOD)
    text_seed = json.dumps({**GOOD, "seed": "7"})
    lower_disease = json.dumps({**GOOD, "disease": "rsv"})
    no_sampler_key = json.dumps({**GOOD, "sampler_opts": {"cores": 1}})
    empty_sampler = json.dumps({**GOOD, "sampler_opts": {}})
    missing = json.dumps({k: v for k, v in GOOD.items() if k not in ("production_date", "config_version")})
    bad_date = json.dumps({**GOOD, "report_date": "2025-02-30"})
    text_widths = json.dumps({**GOOD, "quantile_width": ["0.5"]})
    extra = json.dumps({**GOOD, "notes": "x" * 5000})
    truncated = good[: len(good) // 2]
    only_ids = json.dumps({"job_id": "j", "task_id": "t"})
    return [good, text_seed, lower_disease, no_sampler_key, empty_sampler, missing, bad_date, text_widths, extra,
            truncated, only_ids, json.dumps(GOOD, indent=2), "[1, 2]"]


def test_validation_on_made_up_bodies(spark):
    bodies = made_up_bodies()
    df = spark.createDataFrame([(f"job/{i}.json", b) for i, b in enumerate(bodies)], "config_path string, body string")
    got = {r.config_path: (r.parsed, r.valid, r.missing_keys, r.bad_fields)
           for r in C.validation_issues(df).collect()}
    for i, b in enumerate(bodies):
        assert got[f"job/{i}.json"] == expected_issues(b), (i, b[:200])


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_validation_on_tables(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    rows = duckdb.sql(f"SELECT config_path, body FROM '{folder}/task_configs.parquet'").fetchall()
    got = {r.config_path: (r.parsed, r.valid, r.missing_keys, r.bad_fields)
           for r in P.config_validation_issues(spark, folder).collect()}
    assert len(got) == len(rows)
    for path, body in rows:
        assert got[path] == expected_issues(body), path


def test_intake_fields(spark):
    df = spark.createDataFrame([("job/a.json", json.dumps(GOOD)), ("job/b.json", json.dumps(GOOD)),
                                ("job/c.json", "{")], "config_path string, body string")
    rows = {r.config_path: r for r in C.intake(df).collect()}
    assert set(rows) == {"job/a.json", "job/b.json"}
    r = rows["job/a.json"]
    assert r.as_of_date == dt.date(2025, 2, 26) and r.iter_warmup == -5 and r.chains == 2
    assert r.low_case_count_threshold == 5 and r.exclusions_path is None and r.quantile_width == [0.5, 0.9]


def test_intake_fails_without_configs(spark):
    df = spark.createDataFrame([], "config_path string, body string")
    with pytest.raises(RtError) as err:
        C.intake(df)
    assert err.value.code == "no_configs"


def test_task_parameter_statuses(spark, sf_dir):
    rows = P.task_parameters(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r.gi_status in ("ok", "not_one_row_returned", "absent")
        assert (r.generation_interval is not None) == (r.gi_status == "ok")
        if r.delay_status == "absent":
            assert r.delay == [1.0]
        assert (r.right_truncation is not None) == (r.truncation_status == "ok")


def test_metadata_written_once_per_task(spark, sf_dir, tmp_path):
    out = P.export_metadata(spark, sf_dir, str(tmp_path / "meta"))
    rows = out.collect()
    assert len(rows) == P.valid_tasks(spark, sf_dir).count()
    assert len({(r.job_id, r.task_id) for r in rows}) == len(rows)
    r = rows[0]
    assert r.samples_path == f"{r.job_id}/samples/{r.task_id}.parquet"
    assert r.diagnostics_path == f"{r.job_id}/tasks/{r.task_id}/diagnostics.parquet"
    assert isinstance(r.report_date, dt.date) and r.exclusions_path == "" and r.run_at
