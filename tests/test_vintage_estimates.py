from pyspark.sql import functions as F

from rtspark.streaming import estimates as SE

# The counts are made up for the test: one state with about 40 visits a day, in three vintages.
VISITS = """
    SELECT bigint(1) AS facility, report_date, date_sub(report_date, lag) AS reference_date, 'CA' AS geo_value, stored AS disease,
           'count_ed_visits' AS metric, double(40 + (lag * 7) % 5) AS value
    FROM (SELECT explode(array(date'2025-01-08', date'2025-01-15', date'2025-01-22')) AS report_date)
    LATERAL VIEW explode(sequence(1, 56)) AS lag LATERAL VIEW explode(array('RSV', 'Influenza')) AS stored"""
PARAMETERS = """
    SELECT parameter, 'RSV' AS disease, cast(null AS string) AS geo_value, date'2024-01-01' AS start_date, cast(null AS date) AS end_date,
           cast(null AS date) AS reference_date, value
    FROM VALUES ('generation_interval', array(0D, 0.5D, 0.5D)), ('delay', array(0.5D, 0.5D)) AS t(parameter, value)"""


def test_whole_vintages_are_estimated_once(spark, tmp_path):
    landing, markers, output, checkpoint = (str(tmp_path / name) for name in ("landing", "markers", "output", "checkpoint"))
    visits, params = spark.sql(VISITS), spark.sql(PARAMETERS)
    exclusions = spark.sql("SELECT date'2025-01-08' AS report_date, date'2025-01-01' AS reference_date, 'CA' AS geo_value, 'RSV' AS disease")
    ends = visits.groupBy("report_date").agg(F.count("*").alias("n_rows"))
    calls = []

    def arrive(rows, marked):
        SE.land_piece(rows, landing, files=2)
        SE.land_markers(ends.filter(marked), markers)
        SE.start_vintage_estimates(spark, landing, markers, exclusions, params, output, checkpoint, files_per_batch=1,
                                   settings={"iter_sampling": 20, "horizon": 0}).awaitTermination()
        calls.append({str(r.report_date)[8:] for r in SE.read_finished(spark, output).collect()})
        return set((tmp_path / "output/estimates").glob("report_date=2025-01-08/*.parquet"))

    # The first vintage is whole but for its last days, the second has no end marker, the third is split.
    late = (F.col("report_date") == "2025-01-08") & (F.datediff("report_date", "reference_date") < 4)
    third = F.col("report_date") == "2025-01-22"
    arrive(visits.filter(~late & ~third), "report_date <> '2025-01-15'")
    first = arrive(visits.filter(late | third & (F.col("disease") == "RSV")), "false")
    arrive(visits.filter(third & (F.col("disease") != "RSV")), "report_date = '2025-01-15'")
    last = arrive(visits.filter(third).limit(1), "false")  # a row that comes again changes nothing
    assert calls == [set(), {"08"}, {"08", "15", "22"}, {"08", "15", "22"}]

    rows = SE.read_estimates(spark, output)
    assert last == first != set()
    assert rows.count() == 3 * 2 * 56 and rows.filter("not (0 < rt_lower and rt_lower <= rt_median and rt_median <= rt_upper)").isEmpty()
    assert rows.filter("confirm is null").count() == 1
    left = {(r.disease, r.code) for r in spark.read.schema(SE.LEFT_OUT_SCHEMA).parquet(f"{output}/left_out").collect()}
    assert left == {("Influenza", "generation_interval:not_one_row_returned"), ("Influenza", "delay:not_one_row_returned")}


def test_a_larger_piece_is_landed_in_more_files_of_the_same_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SE, "ROWS_A_FILE", 50)
    SE.land_piece(spark.sql(VISITS), str(tmp_path / "landing"))
    rows = [r["count"] for r in spark.read.parquet(str(tmp_path / "landing")).groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 3 * 2 * 56 and max(rows) < 2 * 50 + 25
