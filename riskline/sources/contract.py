"""The transaction contract: parsing, event time and validation.

Each message text is parsed once into a VARIANT; JSON types are read from it
exactly (a JSON string holding a number is a string), so the checks below
can tell a missing field from a null one and a number from text.  Every rule
is a column expression, so validation is one narrow projection and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline import config
from riskline.sources.messages import (
    is_boolean,
    is_number,
    is_object,
    is_present,
    is_string,
    json_type,
)

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
ACCOUNT_PATTERN = r"^ACC-[0-9]{4,8}\z"
# Date, 'T', time, optional 1-6 digit fraction, optional 'Z' or ±hh:mm.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
MIN_AMOUNT = 0.01
MAX_AMOUNT = 1e10

# (output column, JSON path, kind, parent output column or None)
FIELDS = (
    ("transaction_id", "$.transaction_id", "string", None),
    ("account_id", "$.account_id", "string", None),
    ("timestamp", "$.timestamp", "string", None),
    ("amount", "$.amount", "number", None),
    ("currency", "$.currency", "string", None),
    ("transaction_type", "$.transaction_type", "string", None),
    ("merchant", "$.merchant", "object", None),
    ("merchant_id", "$.merchant.merchant_id", "string", "merchant"),
    ("merchant_name", "$.merchant.name", "string", "merchant"),
    ("category", "$.merchant.category", "string", "merchant"),
    ("location", "$.location", "object", None),
    ("latitude", "$.location.latitude", "number", "location"),
    ("longitude", "$.location.longitude", "number", "location"),
    ("city", "$.location.city", "string", "location"),
    ("country", "$.location.country", "string", "location"),
    ("device", "$.device", "object", None),
    ("device_id", "$.device.device_id", "string", "device"),
    ("ip_address", "$.device.ip_address", "string", "device"),
    ("channel", "$.device.channel", "string", "device"),
)
LABEL_FIELDS = (
    ("simulation_metadata", "$.simulation_metadata", "object", None),
    ("is_simulated_fraud", "$.simulation_metadata.is_simulated_fraud", "boolean", "simulation_metadata"),
    ("anomaly_type", "$.simulation_metadata.anomaly_type", "string", "simulation_metadata"),
)
ENUMS = (
    ("currency", config.CURRENCIES),
    ("transaction_type", config.TRANSACTION_TYPES),
    ("category", config.CATEGORIES),
    ("channel", config.CHANNELS),
    ("anomaly_type", config.ANOMALY_TYPES),
)

VALID_COLUMNS = (
    "transaction_id",
    "account_id",
    "event_time",
    "amount",
    "currency",
    "transaction_type",
    "merchant_id",
    "merchant_name",
    "category",
    "latitude",
    "longitude",
    "city",
    "country",
    "device_id",
    "ip_address",
    "channel",
    "is_simulated_fraud",
    "anomaly_type",
)

_KIND_TEST = {"string": is_string, "number": is_number, "object": is_object, "boolean": is_boolean}
_KIND_TYPE = {"string": "string", "number": "double", "boolean": "boolean"}


def event_time(text: Column) -> Column:
    """The UTC instant of an ISO-8601 text; null for any other layout or an
    impossible date.  No offset means UTC (the session zone is UTC)."""
    return F.when(text.rlike(TIMESTAMP_LAYOUT), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def has_offset(text: Column) -> Column:
    return F.coalesce(text.rlike(OFFSET_SUFFIX), F.lit(False))


def _t(name: str) -> str:
    return f"_t_{name}"


def typed(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Parse ``text_col`` once and add ``_is_object`` and one JSON type name
    column ``_t_<field>`` per contract field.  Text after the object, and a
    name that an object holds twice, make the message invalid JSON.

    The type names are produced by a generator (``inline`` of a one-element
    array), which the optimizer does not merge into later projections or
    filters: every type is computed once per row, and the many rules that
    test it read a plain column.
    """
    # The parser stops after the first value.  As the first of two array
    # elements, a text counts only if nothing but its one value is there.  The
    # second element is the text's own hash, which no text can hold.
    own = F.sha2(F.col(text_col).cast("binary"), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(',"'), own, F.lit('"]')))
    alone = F.variant_get(pair, "$[1]", "string") == own
    out = df.withColumn("_j", F.when(alone, F.variant_get(pair, "$[0]", "variant")))
    obj = F.coalesce(F.col("_j").isNotNull() & F.col(text_col).rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    types = F.struct(
        obj.alias("_is_object"),
        *[json_type(F.col("_j"), path).alias(_t(name)) for name, path, _, _ in FIELDS + LABEL_FIELDS],
    )
    return out.select("*", F.inline(F.array(types)))


def _values() -> list[Column]:
    cols = []
    for name, path, kind, _ in FIELDS + LABEL_FIELDS:
        if kind == "object":
            continue
        ok = _KIND_TEST[kind](F.col(_t(name)))
        cols.append(F.when(ok, F.variant_get(F.col("_j"), path, _KIND_TYPE[kind])).alias(name))
    return cols


def _parent_ok(parent: str | None) -> Column:
    return F.lit(True) if parent is None else is_object(F.col(_t(parent)))


def violations() -> Column:
    """The contract rules a typed message breaks, in report order."""
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, _, kind, parent in FIELDS:
        t = F.col(_t(name))
        under = _parent_ok(parent)
        if parent is None:
            missing = missing | ~is_present(t)
        else:
            # children of a missing struct are missing too
            missing = missing | (~is_present(F.col(_t(parent)))) | (under & ~is_present(t))
        wrong = wrong | (under & is_present(t) & ~_KIND_TEST[kind](t))
    for name, _, kind, parent in LABEL_FIELDS:
        t = F.col(_t(name))
        wrong = wrong | (_parent_ok(parent) & is_present(t) & ~_KIND_TEST[kind](t))

    c = F.col
    bad_uuid = is_string(c(_t("transaction_id"))) & ~c("transaction_id").rlike(UUID_PATTERN)
    bad_account = is_string(c(_t("account_id"))) & ~c("account_id").rlike(ACCOUNT_PATTERN)
    bad_ts = is_string(c(_t("timestamp"))) & c("event_time").isNull()
    bad_amount = is_number(c(_t("amount"))) & ~F.coalesce(
        (c("amount") >= MIN_AMOUNT) & (c("amount") < MAX_AMOUNT), F.lit(False)
    )
    bad_coords = (
        is_number(c(_t("latitude"))) & ~F.coalesce(c("latitude").between(-90.0, 90.0), F.lit(False))
    ) | (is_number(c(_t("longitude"))) & ~F.coalesce(c("longitude").between(-180.0, 180.0), F.lit(False)))
    bad_country = is_string(c(_t("country"))) & (F.length(c("country")) != 2)
    bad_enum = F.lit(False)
    for name, allowed in ENUMS:
        bad_enum = bad_enum | (is_string(c(_t(name))) & ~c(name).isin(*allowed))

    obj = c("_is_object") & c("utf8_ok")
    rules = (
        ("missing_field", missing),
        ("wrong_type", wrong),
        ("bad_uuid", bad_uuid),
        ("bad_account_id", bad_account),
        ("bad_timestamp", bad_ts),
        ("bad_amount", bad_amount),
        ("bad_coordinates", bad_coords),
        ("bad_country", bad_country),
        ("bad_enum", bad_enum),
    )
    return F.when(~obj, F.array(F.lit("not_json"))).otherwise(
        F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    )


def check(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Add the contract's value columns, ``event_time`` and ``violations``.

    ``df`` needs ``text_col`` (the message text) and ``utf8_ok``.  All input
    columns are kept; a row is valid when ``violations`` is empty.
    """
    t = typed(df, text_col)
    values = t.select(*df.columns, "_is_object", *[F.col(_t(n)) for n, *_ in FIELDS + LABEL_FIELDS], *_values())
    values = values.withColumn("event_time", event_time(F.col("timestamp")))
    values = values.withColumn("has_labels", is_object(F.col(_t("simulation_metadata"))))
    out = values.withColumn("violations", violations())
    return out.drop("_is_object", *[_t(n) for n, *_ in FIELDS + LABEL_FIELDS])


def valid(checked: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """The rows that meet every rule, as flat transactions, with
    ``has_labels`` (the labels object is present, its fields may be null)."""
    return checked.where(F.size("violations") == 0).select(*keep, *VALID_COLUMNS, "has_labels")


def quarantined(checked: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """The rows that break a rule, with their text and violations."""
    return checked.where(F.size("violations") > 0).select(*keep, "raw_text", "violations")


def parsed(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Decode texts by the fixed schema without validating them.

    ``is_parsed`` is true for JSON objects; a field that is missing, null or
    of another JSON type is null.
    """
    t = typed(df, text_col)
    return t.select(*df.columns, F.col("_is_object").alias("is_parsed"), F.col(_t("timestamp")).alias("_t_timestamp"), *_values())
