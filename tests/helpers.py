import json

from pyspark.sql import functions as F

from riskline.sources import contract, messages

TOPIC_SCHEMA = "msg_offset bigint, topic string, topic_partition int, msg_key binary, msg_value binary, broker_ts timestamp"


def event(**over):
    """A valid transaction object; every value is made up for the test."""
    base = {
        "transaction_id": "5d781ac8-f90d-4a03-88b1-a000000011f2",
        "account_id": "ACC-0042",
        "timestamp": "2025-09-15T00:42:47.358363+00:00",
        "amount": 209.98,
        "currency": "USD",
        "transaction_type": "PURCHASE",
        "merchant": {"merchant_id": "MER-1", "name": "Test Shop", "category": "GROCERY"},
        "location": {"latitude": 40.7128, "longitude": -74.006, "city": "New York", "country": "US"},
        "device": {"device_id": "DEV-1", "ip_address": "192.0.2.1", "channel": "WEB_BROWSER"},
        "simulation_metadata": {"is_simulated_fraud": False, "anomaly_type": "NONE"},
    }
    for k, v in over.items():
        if v is _DROP:
            base.pop(k, None)
        else:
            base[k] = v
    return base


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def topic_rows(spark, values, broker_ts="2025-09-15 00:43:00"):
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            b = json.dumps(v).encode()
        elif isinstance(v, str):
            b = v.encode()
        else:
            b = v
        rows.append((i, "t", 0, b"ACC-0042", b, None))
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    return df.withColumn("broker_ts", F.lit(broker_ts).cast("timestamp"))


def checked(spark, values):
    return contract.check(messages.with_text(topic_rows(spark, values)))


def tx_frame(spark, rows):
    """Transactions from (transaction_id, account_id, time text, lat, lon[, amount, device])."""
    out = []
    for r in rows:
        tid, acc, t, lat, lon = r[:5]
        amount = r[5] if len(r) > 5 else 10.0
        device = r[6] if len(r) > 6 else "DEV-1"
        out.append((tid, acc, t, float(lat), float(lon), float(amount), device, "City", "CC", "GROCERY"))
    df = spark.createDataFrame(
        out,
        "transaction_id string, account_id string, t string, latitude double, longitude double, amount double, device_id string, city string, country string, category string",
    )
    return df.withColumn("event_time", F.col("t").cast("timestamp")).drop("t")
