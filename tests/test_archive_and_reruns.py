import glob
import json

import pytest
from pyspark.sql import functions as F
from rtspark.plans import configs, fits
from rtspark.plans.fits import posterior_quantile_summaries
from rtspark.sources import configs as C
from tests.compare import assert_same, duck


def test_requests_become_valid_config_files(spark, odd_dir, tmp_path):
    plan = configs.configure_jobs(spark, odd_dir, str(tmp_path))
    assert_same(plan.drop("task_id", "config"), duck(odd_dir), configs.JOB_REQUEST_CONFIGS_SQL)
    files = glob.glob(f"{tmp_path}/configs/*/*.json")
    assert len(files) == plan.count() == plan.select("task_id").distinct().count()
    row = plan.first()
    with open(f"{tmp_path}/configs/{row.job_id}/{row.task_id}.json") as f:
        assert json.load(f)["facility_active_proportion"] == row.facility_active_proportion
    assert C.validation_issues(C.read_config_files(spark, f"{tmp_path}/configs")).filter("not valid").isEmpty()
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert {"no job id", "facility_active_proportion is not from 0 to 1"} <= reasons


def test_rebuilt_summaries_equal_the_published_ones_of_the_same_width(spark, sf_dir):
    rebuilt = fits.outputs_from_saved_fits(spark, sf_dir)
    shared = "_width is null or _width in (0.5, 0.95)"
    published = posterior_quantile_summaries(spark, sf_dir).filter(shared)
    assert rebuilt.filter(shared).exceptAll(published).isEmpty() and published.exceptAll(rebuilt).isEmpty()
    wide = {w: rebuilt.filter(F.col("_width") == w).agg(F.avg(F.col("_upper") - F.col("_lower"))).first()[0] for w in (0.5, 0.8, 0.95)}
    assert wide[0.5] < wide[0.8] < wide[0.95]
