"""Activity jobs that read and write files: round trips and agreement with the queries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import activity as act
from quarry.plans import activity, classify
from quarry.sources.sinks import read_csv_rows, read_csv_with_header, write_csv_with_header
from tests.helpers import assert_same_rows, spark_rows


def _table(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def test_validate_job_splits_lines(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "validated")
    seen = activity.validate_activity_job(spark, _table(sf001, "activity_lines"), out)
    accepted = activity.read_validated(spark, out)
    rejected = activity.read_validated(spark, out, accepted=False)
    assert seen["lines"] == accepted.count() + rejected.count()
    assert seen["dropped"] == rejected.count()
    expected = activity.activity_reader(spark, sf001)
    assert_same_rows(spark_rows(accepted.select(*expected.columns)), spark_rows(expected))
    assert_same_rows(spark_rows(rejected), spark_rows(activity.activity_rejects(spark, sf001)))


def test_popular_items_job_lines(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "items")
    activity.popular_items_job(spark, _table(sf001, "activity_lines"), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    expected = activity.popular_items(spark, sf001).orderBy("rank").collect()
    assert lines == [f"{r.item_id}\t{r.n}" for r in expected]


def test_ranking_csv_round_trip(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "sellers_csv")
    activity.ranking_csv_job(spark, _table(sf001, "activity_lines"), out, key="seller_id")
    header = spark.read.text(out).first().value
    assert header == "rank,seller_id,n"
    back = read_csv_with_header(spark, out, {"rank": "int", "seller_id": "bigint", "n": "bigint"})
    expected = activity.popular_sellers(spark, sf001).select("rank", "seller_id", "n")
    assert_same_rows(spark_rows(back), spark_rows(expected))


def test_flatten_job_round_trip(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "flat")
    activity.flatten_activity_job(spark, _table(sf001, "user_log"), _table(sf001, "user_info"),
                                  out)
    expected = activity.flatten_activity(spark, sf001)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in expected.schema)
    back = read_csv_rows(spark, out, schema)
    assert_same_rows(spark_rows(back), spark_rows(expected))


def test_features_job_round_trip(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "features")
    classify.features_job(spark, _table(sf001, "activity_lines"), out)
    expected = classify.user_seller_features(spark, sf001)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in expected.schema)
    assert_same_rows(spark_rows(read_csv_rows(spark, out, schema)), spark_rows(expected))


def test_known_buyer_report_from_header_csv(spark, sf001, tmp_out):
    log = spark.read.parquet(_table(sf001, "user_log"))
    info = spark.read.parquet(_table(sf001, "user_info"))
    log_csv, info_csv = os.path.join(tmp_out, "log_csv"), os.path.join(tmp_out, "info_csv")
    # Columns in another order than the Parquet table, to show the reader goes by name.
    write_csv_with_header(log.select(*reversed(log.columns)), log_csv)
    write_csv_with_header(info.select("gender", "user_id", "age_range"), info_csv)
    for by in ("gender", "age_range"):
        from_csv = activity.known_buyer_report_job(spark, log_csv, info_csv, by, fmt="csv")
        from_parquet = activity.known_buyer_report_job(
            spark, _table(sf001, "user_log"), _table(sf001, "user_info"), by)
        assert from_csv.columns == from_parquet.columns
        assert_same_rows(spark_rows(from_csv), spark_rows(from_parquet))


def test_header_csv_unparsable_fields_become_null(spark, tmp_out):
    path = os.path.join(tmp_out, "profiles")
    # Made-up profile rows; the second has an age that is not a number.
    rows = [("1", "3", "0"), ("2", "u", "1"), ("3", "", "2")]
    spark.createDataFrame(rows, "user_id string, age_range string, gender string") \
        .write.option("header", True).csv(path)
    back = read_csv_with_header(spark, path, activity.INFO_TYPES)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 3, 0), (2, None, 1), (3, None, 2)]
    assert dict(back.dtypes) == {"user_id": "bigint", "age_range": "int", "gender": "int"}


def test_known_shares_sql_view(spark, sf001):
    activity.known_buyer_report_job(spark, _table(sf001, "user_log"),
                                    _table(sf001, "user_info"))
    n = spark.sql("SELECT count(*) AS n FROM user_log WHERE action_type = 2").first().n
    assert n == spark.read.parquet(_table(sf001, "user_log")) \
        .where(F.col("action_type") == 2).count()
    total = act.known_buyer_shares(spark.table("user_log"), spark.table("user_info"), "gender")
    assert abs(sum(r.share for r in total.collect()) - 1.0) < 1e-9


def test_known_buyer_report_written(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "report")
    report = activity.known_buyer_report_job(spark, _table(sf001, "user_log"),
                                             _table(sf001, "user_info"), "age_range",
                                             out_path=out)
    back = read_csv_with_header(spark, out, {"age_range": "int", "n": "bigint",
                                             "share": "double"})
    assert back.columns == report.columns
    shares = [r.share for r in back.collect()]
    assert shares == sorted(shares)
    assert_same_rows(spark_rows(back), spark_rows(report))


def test_classifier_report_job(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "classifier_report")
    models = classify.classifier_report_job(spark, _table(sf001, "activity_lines"),
                                            _table(sf001, "pair_labels"), out)
    assert set(models) == {"logistic", "svm"}
    back = read_csv_with_header(spark, out, {"n_rows": "bigint", "error": "double"})
    got = {(r.model, r.split): r.error for r in back.collect()}
    expected = {(r.model, r.split): r.error
                for r in classify.classifier_error_report(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key, error in expected.items():
        assert abs(got[key] - error) < 1e-9


def test_line_breaks_are_no_digits(spark):
    from quarry.sources.activity import rejected_activity

    good = "1,2,0,4,5,6,7,1111,2"
    lines = spark.createDataFrame(
        [("f", i, good + end) for i, end in enumerate(("", "\r", "\n", "\r\n"))],
        "source string, line_no long, line string")
    assert [(r["line_no"], r["reason"]) for r in rejected_activity(lines).orderBy("line_no").collect()] \
        == [(1, "action"), (2, "action"), (3, "action")]
