import pytest
from pyspark.sql import functions as F

from rtspark.functions.pmf import discretised_gamma
from rtspark.operators import parameters as PM
from rtspark.plans import parameters as P
from tests.compare import assert_same, duck

CASES = [
    (P.pmf_checks, P.PMF_CHECKS_SQL),
    (P.generation_interval_prepared, P.GENERATION_INTERVAL_PREPARED_SQL),
    (P.parameter_versions_in_force, P.PARAMETER_VERSIONS_IN_FORCE_SQL),
    (P.latest_truncation_estimate, P.LATEST_TRUNCATION_ESTIMATE_SQL),
    (P.parameter_overlap_audit, P.PARAMETER_OVERLAP_AUDIT_SQL),
    (P.truncation_pmf_trimmed, P.TRUNCATION_PMF_TRIMMED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


def test_gamma_golden():
    m = discretised_gamma(2.0, 0.25, 26)
    assert len(m) == 27 and m[0] == 0.0
    assert abs(m[1] - 0.0478174439101) < 1e-12
    assert abs(m[2] - 0.0760979101401) < 1e-12
    assert abs(m[-1] - 0.0025002713329) < 1e-12
    assert abs(sum(m) - 1) < 1e-12


def test_gamma_rejects_bad_specs():
    assert discretised_gamma(None, 1.0, 5) is None
    assert discretised_gamma(2.0, 0.0, 5) is None
    assert discretised_gamma(2.0, 1.0, 0) is None
    m = discretised_gamma(2.7, 0.6, 1)
    assert m == [0.0, 1.0]


def test_gamma_query_laws(spark, sf_dir):
    rows = P.gamma_interval_pmf(spark, sf_dir).collect()
    assert rows
    for r in rows:
        if r.pmf is not None:
            assert min(r.pmf) >= 0 and abs(sum(r.pmf) - 1) < 1e-9 and r.pmf[0] == 0.0


def test_version_boundaries(spark):
    # Made-up versions: one closed, one open, and the day before the first.
    params = spark.createDataFrame(
        [("delay", "X", None, "2024-01-01", "2024-02-01", None, [1.0]),
         ("delay", "X", None, "2024-02-01", None, None, [0.5, 0.5])],
        "parameter string, disease string, geo_value string, start_date string, end_date string, "
        "reference_date string, value array<double>")
    params = params.select("parameter", "disease", "geo_value", F.to_date("start_date").alias("start_date"),
                           F.to_date("end_date").alias("end_date"), F.to_date("reference_date").alias("reference_date"),
                           "value")
    req = spark.createDataFrame([("2023-12-31",), ("2024-01-01",), ("2024-02-01",)], "d string").select(
        F.to_date("d").alias("as_of_date"), F.lit("delay").alias("parameter"), F.lit("X").alias("disease"))
    got = {str(r.as_of_date): (r.status, r.value) for r in PM.versions_in_force(req, params, ["delay"]).collect()}
    assert got["2023-12-31"] == ("not_one_row_returned", None)
    assert got["2024-01-01"] == ("found", [1.0])
    assert got["2024-02-01"] == ("found", [0.5, 0.5])


def test_truncation_trim_example(spark):
    df = spark.createDataFrame([([0.1, 0.2, 0.7], 2), ([0.5, 0.5], 3)], "value array<double>, n_rows int")
    trimmed, cut = PM.trim_to_series("value", "n_rows")
    rows = df.select(trimmed.alias("t"), cut.alias("c")).collect()
    assert rows[0].t == [0.1, 0.2] and rows[0].c
    assert rows[1].t == [0.5, 0.5] and not rows[1].c
