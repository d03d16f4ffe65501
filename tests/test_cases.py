"""Investigation jobs against their reference SQL and hand-worked rows."""

import os

import pytest
from pyspark.sql import functions as F

from riskline.plans import case_sql, cases
from test_arrivals import same_rows
from test_gold_oracle import duck

JOBS = [
    (cases.alert_case_files, case_sql.ALERT_CASES_SQL),
    (cases.common_point_of_compromise, case_sql.COMPROMISED_MERCHANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    path = os.path.join(data_root, folder)
    cols, want = duck(path, sql)
    assert want
    same_rows(job(spark, path), cols, want)


def table(spark, rows, columns):
    df = spark.createDataFrame(rows, columns + ", t string")
    return df.withColumn("timestamp", F.concat(F.lit("2025-03-"), "t").cast("timestamp")).drop("t")


def test_cases_split_after_a_day_without_alerts(spark):
    alerts = [
        ("a", "ACC-1", 5.0, ["X(1)"], "01 10:00:00"), ("a", "ACC-1", 7.0, ["X(2)"], "01 10:00:00"),
        ("b", "ACC-1", 1.0, ["W"], "02 10:00:00"),  # exactly 24 hours later: the same case
        ("c", "ACC-1", 2.0, [], "03 10:00:01"),
    ]
    history = [("p", "ACC-1", 3.0, [], "04 10:00:01"), ("q", "ACC-1", 4.0, [], "04 10:00:02"), ("r", "ACC-1", 6.0, [], "02 12:00:00"),
               ("r", "ACC-1", 6.0, [], "02 12:00:00"), ("b", "ACC-1", 1.0, [], "02 10:00:00"), ("s", "ACC-2", 9.0, [], "02 10:00:00")]
    columns = "transaction_id string, account_id string, amount double, reasons array<string>"
    got = cases.case_summary(cases.case_listing(table(spark, history, columns), table(spark, alerts, columns))).orderBy("case_start").collect()
    assert [tuple(r)[3:] for r in got] == [(2, 8.0, ["W", "X"], 1, 6.0), (1, 2.0, [], 2, 9.0)]


def test_only_payments_before_the_first_fraud_make_victims(spark):
    rows = [
        ("ACC-1", "M1", 0, "10 00:00:00"), ("ACC-1", "M1", 0, "10 00:00:00"), ("ACC-1", "M2", 1, "11 00:00:00"),
        ("ACC-1", "M3", 0, "11 00:00:00"), ("ACC-1", "M3", 1, "20 00:00:00"), ("ACC-2", "M1", 0, "01 00:00:00"),
    ]
    got = cases.compromised_merchants(table(spark, rows, "account_id string, merchant_id string, is_fraud int")).collect()
    assert [(r.merchant_id, r.victims, r.accounts, r.victim_share) for r in got] == [("M1", 1, 2, 0.5)]
