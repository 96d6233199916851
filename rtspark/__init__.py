"""rtspark: epidemic-surveillance analytics on Spark.

Facility-level emergency-department visit counts are rolled up into daily state
and national series, reviewer-excluded points are masked, versioned delay
distributions are looked up as of a date, and a Bayesian renewal model gives
posterior draws of the reproduction number (Rt), growth rate, nowcasts and
forecasts, with quantile summaries and sampler diagnostics.

Every operator is a DataFrame -> DataFrame transformation over all report dates,
jurisdictions and diseases at once, so a weekly run and a multi-year backfill are
the same Spark job.
"""

__all__ = ["session"]
