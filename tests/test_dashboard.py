"""The dashboard's cube and star schema against their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from riskline.plans import dashboard, dashboard_sql, gold
from test_arrivals import same_rows
from test_gold_oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    cube = dashboard.dashboard_filter_cube(spark, path)
    same_rows(cube, *duck(path, dashboard_sql.FILTER_CUBE_SQL))
    total = cube.where(" AND ".join(f"{c} IS NULL" for c in dashboard.CUBE_KEYS)).collect()
    kpis = gold.kpi_summary(spark, path).first()
    assert [(r.transactions, r.exposure, r.compromised_accounts) for r in total] == [
        (kpis.total_transactions, kpis.total_fraud_amount, kpis.total_compromised_accounts)
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_gives_history_back(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    facts = dashboard.star_schema_build(spark, path, str(tmp_path))
    keys = [key for key, _ in dashboard.DIMENSIONS.values() if key != "rule_key"]
    same_rows(facts.drop(*keys), *duck(path, dashboard_sql.STAR_FACTS_SQL))
    for name, (key, columns) in dashboard.DIMENSIONS.items():
        if name != "rule":
            # As many keys as values as pairs of both: each stands for the other.
            one, other, pairs = [facts.select(*c).distinct().count() for c in ([key], columns, [key, *columns])]
            assert one == other == pairs == spark.read.parquet(f"{tmp_path}/{name}").count()


def test_a_missing_dimension_row_is_noticed(spark, data_root, tmp_path):
    out = str(tmp_path)
    dashboard.write_star_schema(spark.read.parquet(os.path.join(data_root, "sf0.001", "txn_history.parquet")), out)
    assert not any(dashboard.missing_keys(spark, out).values())
    devices = spark.read.parquet(f"{out}/device")
    lost = devices.agg(F.min("device_key")).first()[0]
    rest = [tuple(r) for r in devices.where(F.col("device_key") != lost).collect()]
    spark.createDataFrame(rest, devices.schema).write.mode("overwrite").parquet(f"{out}/device")
    assert {key for key, n in dashboard.missing_keys(spark, out).items() if n} == {"device_key"}
