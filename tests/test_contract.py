import json

from pyspark.sql import functions as F

from helpers import DROP, checked, event
from riskline.sources import contract


def violations(spark, values):
    rows = checked(spark, values).orderBy("msg_offset").select("violations").collect()
    return [r.violations for r in rows]


def test_valid_event_passes(spark):
    assert violations(spark, [event()]) == [[]]


def test_accepted_unusual_values(spark):
    vals = [
        event(amount=0.01),
        event(location={"latitude": 90.0, "longitude": -180.0, "city": "São Paulo", "country": "BR"}),
        event(simulation_metadata=DROP),
        event(extra_field=1),
        event(timestamp="2025-09-15T10:00:00+02:00"),
        event(timestamp="2025-09-15T10:00:00Z"),
        event(timestamp="2025-09-15T10:00:00"),
        event(timestamp="2025-09-15T10:00:00.123"),
        event(simulation_metadata={"is_simulated_fraud": None, "anomaly_type": None}),
        event(transaction_id="5D781AC8-F90D-4A03-88B1-A000000011F2"),
    ]
    assert violations(spark, vals) == [[]] * len(vals)


def test_text_after_the_object_is_refused(spark):
    whole = json.dumps(event())
    tails = [",0", ',"0"', ",0] trailing", ",0]" + whole, whole, "]", " x", ',"' + "0" * 64 + '"]']
    assert violations(spark, [whole + t for t in tails]) == [["not_json"]] * len(tails)
    assert violations(spark, [" \n" + whole + "\n "]) == [[]]


def test_each_rule(spark):
    cases = [
        ("{broken", ["not_json"]),
        ("", ["not_json"]),
        ("null", ["not_json"]),
        ("[1, 2]", ["not_json"]),
        (event(amount=DROP), ["missing_field"]),
        (event(amount=None), ["missing_field"]),
        (event(merchant=DROP), ["missing_field"]),
        (event(amount="12.5"), ["wrong_type"]),
        (event(amount="NaN"), ["wrong_type"]),
        (event(account_id=1000035), ["wrong_type"]),
        (event(merchant="shop"), ["wrong_type"]),
        (event(transaction_id="not-a-uuid"), ["bad_uuid"]),
        (event(account_id="ACC-123"), ["bad_account_id"]),
        (event(account_id="acc-1234"), ["bad_account_id"]),
        (event(timestamp="2025-09-15"), ["bad_timestamp"]),
        (event(timestamp="2025-02-30T00:00:00"), ["bad_timestamp"]),
        (event(timestamp="2025-09-15 10:00:00"), ["bad_timestamp"]),
        (event(amount=0), ["bad_amount"]),
        (event(amount=0.005), ["bad_amount"]),
        (event(amount=-5), ["bad_amount"]),
        (event(amount=1e10), ["bad_amount"]),
        (event(location={"latitude": 90.0001, "longitude": 0.0, "city": "X", "country": "US"}), ["bad_coordinates"]),
        (event(location={"latitude": 0.0, "longitude": -180.0001, "city": "X", "country": "US"}), ["bad_coordinates"]),
        (event(location={"latitude": 0.0, "longitude": 0.0, "city": "X", "country": "USA"}), ["bad_country"]),
        (event(currency="usd"), ["bad_enum"]),
        (event(currency=" USD"), ["bad_enum"]),
        (event(simulation_metadata={"is_simulated_fraud": True, "anomaly_type": "OTHER"}), ["bad_enum"]),
        (event(amount=0, currency="XXX", account_id="bad"), ["bad_account_id", "bad_amount", "bad_enum"]),
    ]
    got = violations(spark, [c[0] for c in cases])
    for (value, want), have in zip(cases, got):
        assert have == want, (value, have)


def test_invalid_utf8_and_null_value(spark):
    got = violations(spark, [b"\xff\xfe{}", None])
    assert got == [["not_json"], ["not_json"]]


def test_event_time_parsing(spark):
    df = spark.createDataFrame(
        [("2025-09-15T10:00:00+02:00",), ("2025-09-15T08:00:00Z",), ("2025-09-15T08:00:00.5",), ("2025-09-15",), ("2025-13-01T00:00:00",)],
        "s string",
    )
    rows = df.select(contract.event_time(F.col("s")).cast("string").alias("t"), contract.has_offset(F.col("s")).alias("o")).collect()
    assert [r.t for r in rows] == ["2025-09-15 08:00:00", "2025-09-15 08:00:00", "2025-09-15 08:00:00.5", None, None]
    assert [r.o for r in rows] == [True, True, False, False, False]


def test_valid_values_extracted(spark):
    c = checked(spark, [event()])
    row = contract.valid(c).collect()[0]
    assert row.amount == 209.98 and row.category == "GROCERY" and row.city == "New York"
    assert row.is_simulated_fraud is False and row.anomaly_type == "NONE"
    assert str(row.event_time) == "2025-09-15 00:42:47.358363"


def test_every_message_lands_once(spark):
    vals = [event(), "{bad", event(amount=0), json.dumps(event()).replace(" ", "")]
    c = checked(spark, vals)
    assert contract.valid(c).count() + contract.quarantined(c).count() == len(vals)
