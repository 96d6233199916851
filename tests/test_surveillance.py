import pytest

from rtspark.plans import surveillance as P
from tests.compare import assert_same, duck

CASES = [
    (P.state_daily_series, P.STATE_DAILY_SERIES_SQL),
    (P.national_daily_series, P.NATIONAL_DAILY_SERIES_SQL),
    (P.masked_daily_series, P.MASKED_DAILY_SERIES_SQL),
    (P.low_case_count_flags, P.LOW_CASE_COUNT_FLAGS_SQL),
    (P.latest_report_slice, P.LATEST_REPORT_SLICE_SQL),
    (P.low_count_rollup, P.LOW_COUNT_ROLLUP_SQL),
    (P.series_completeness, P.SERIES_COMPLETENESS_SQL),
    (P.model_input_calendar, P.MODEL_INPUT_CALENDAR_SQL),
    (P.weekly_state_totals, P.WEEKLY_STATE_TOTALS_SQL),
    (P.vintage_revisions, P.VINTAGE_REVISIONS_SQL),
    (P.reporting_facility_counts, P.REPORTING_FACILITY_COUNTS_SQL),
    (P.active_facilities, P.ACTIVE_FACILITIES_SQL),
    (P.active_facility_series, P.ACTIVE_FACILITY_SERIES_SQL),
    (P.exclusion_match_report, P.EXCLUSION_MATCH_REPORT_SQL),
    (P.exclusion_file_intake, P.EXCLUSION_FILE_INTAKE_SQL),
    (P.task_grid, P.TASK_GRID_SQL),
    (P.task_grid_without_pairs, P.TASK_GRID_WITHOUT_PAIRS_SQL),
    (P.rerun_selection, P.RERUN_SELECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)
