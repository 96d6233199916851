from pyspark.sql import functions as F

from rtspark.operators import series as S
from rtspark.plans import fits, surveillance
from rtspark.sources import tables


def test_masking_keeps_every_row(spark, odd_dir):
    counts = S.window_counts(tables.facility_visits(spark, odd_dir))
    assert surveillance.masked_daily_series(spark, odd_dir).count() == S.daily_series(counts).count()


def test_national_is_states_plus_stored_us(spark, sf_dir):
    counts = S.window_counts(tables.facility_visits(spark, sf_dir))
    states = S.state_series(counts).groupBy("report_date", "reference_date", "disease").agg(F.sum("confirm").alias("s"))
    stored_us = (counts.filter(F.col("geo_value") == "US").groupBy("report_date", "reference_date", "disease")
                 .agg(F.sum("value").alias("u")))
    nation = S.national_series(counts)
    joined = (nation.join(states, on=["report_date", "reference_date", "disease"], how="left")
              .join(stored_us, on=["report_date", "reference_date", "disease"], how="left"))
    bad = joined.filter(F.abs(F.col("confirm") - F.coalesce("s", F.lit(0.0)) - F.coalesce("u", F.lit(0.0))) > 1e-6)
    assert joined.count() > 0 and bad.count() == 0


def test_one_vintage_alone_equals_its_slice(spark, sf_dir):
    visits = tables.facility_visits(spark, sf_dir)
    day = visits.agg(F.min("report_date")).collect()[0][0]
    alone = S.daily_series(S.window_counts(visits.filter(F.col("report_date") == F.lit(day))))
    batch = S.daily_series(S.window_counts(visits)).filter(F.col("report_date") == F.lit(day))
    assert alone.exceptAll(batch).count() == 0 and batch.exceptAll(alone).count() == 0


def test_intervals_nest_as_widths_grow(spark, sf_dir):
    s = fits.posterior_quantile_summaries(spark, sf_dir).filter(F.col("_width").isNotNull())
    narrow = s.filter(F.col("_width") == 0.5).select("task_id", "_variable", "time",
                                                     F.col("_lower").alias("l1"), F.col("_upper").alias("u1"))
    wide = s.filter(F.col("_width") == 0.95).select("task_id", "_variable", "time",
                                                    F.col("_lower").alias("l2"), F.col("_upper").alias("u2"))
    pairs = narrow.join(wide, on=["task_id", "_variable", "time"])
    assert pairs.count() > 0
    assert pairs.filter((F.col("l2") > F.col("l1")) | (F.col("u2") < F.col("u1"))).count() == 0
