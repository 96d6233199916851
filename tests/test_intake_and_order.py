"""Strict config parsing, the order of published rows and long-tailed intervals."""

import glob

import pyarrow.parquet as pq
import pytest

from rtspark.errors import RtError
from rtspark.functions.pmf import discretised_gamma
from rtspark.sources import tables
from rtspark.sources.configs import validation_issues


def test_text_after_the_object_makes_a_config_unparsed(spark):
    bodies = ['{"job_id": "a"}', ' {"job_id": "a"}\n', '{"job_id": "a"} {"job_id": "b"}', '{"job_id": "a"}, {}', '{"job_id": "a"} x', "[1]", None]
    configs = spark.createDataFrame([(str(k), b) for k, b in enumerate(bodies)], "config_path string, body string")
    parsed = {r.config_path: r.parsed for r in validation_issues(configs).collect()}
    assert [parsed[str(k)] for k in range(len(bodies))] == [True, True, False, False, False, False, False]


def test_long_tails_have_no_negative_mass():
    mass = discretised_gamma(2.0, 1.0, 60)
    assert min(mass) >= 0 and abs(sum(mass) - 1) < 1e-12


def test_a_missing_table_is_a_coded_error(spark, tmp_path):
    with pytest.raises(RtError) as error:
        tables.facility_visits(spark, str(tmp_path))
    assert error.value.code == "file_not_found" and "facility_visits" in str(error.value)
