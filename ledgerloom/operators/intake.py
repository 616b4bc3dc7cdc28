"""Stateless intake of the event feed: decode, key check, routing, field checks.

Everything here is a column expression over one record, so the whole
intake is one scan and one projection; the only shuffle is the de-duplication
of re-read records. The checks run in a fixed order and the first failing
one names the dead letter's reason:

1. MALFORMED_EVENT: the value is not one JSON object, or a field has the
   wrong kind (an id that is not a UUID, money that is neither a JSON number
   nor a string holding a plain decimal, or has more than 12 integer digits, a currency outside the list, an event
   type that is not a string, an event time that is not an integer).
2. BAD_PARTITION_KEY: the record key is not the customer id, so the
   per-customer order the ledger relies on would not hold.
3. UNSUPPORTED_EVENT_TYPE: the event type is not exactly a known one.
4. INVALID_FIELD: a required field is missing or an amount is not positive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import is_uuid, sha256_hex
from ledgerloom.schemas import CASH_EVENT_TYPES, CURRENCIES, EVENT_ID_FIELDS, EVENT_MONEY_FIELDS, MONEY, ORDER_EVENT_TYPES

KNOWN_EVENT_TYPES = ORDER_EVENT_TYPES + CASH_EVENT_TYPES
MIN_AMOUNT = "0.00000001"

ENVELOPE = T.StructType(
    [T.StructField(f, T.StringType()) for f, _ in EVENT_ID_FIELDS]
    + [T.StructField(f, MONEY) for f, _ in EVENT_MONEY_FIELDS]
    + [
        T.StructField("eventType", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("occurredAtEpochMs", T.LongType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
_OBJECT_PROBE = T.StructType([T.StructField("eventId", T.StringType()), T.StructField("_corrupt", T.StringType())])
# Money fields read back as text, to check quoted amounts on their text.
_MONEY_TEXT = T.StructType([T.StructField(f, T.StringType()) for f, _ in EVENT_MONEY_FIELDS])

DECODED_COLUMNS = (
    ["event_id", "event_type"]
    + [c for f, c in EVENT_ID_FIELDS if c != "event_id"]
    + [c for _, c in EVENT_MONEY_FIELDS]
    + ["currency", "occurred_at"]
)
# Column order of a decoded event, as the feed reports publish it.
EVENT_COLUMNS = [
    "event_id", "event_type", "reference_id", "customer_id", "settled_cash_account_id", "reserved_cash_account_id",
    "unsettled_cash_buys_account_id", "unsettled_cash_sales_account_id", "settlement_pending_account_id",
    "brokerage_omnibus_account_id", "withdrawal_id", "callback_id", "fill_id", "amount", "held_amount", "fill_amount",
    "release_amount", "currency", "occurred_at",
]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _event_type_not_string(value: Column, event_type: Column) -> Column:
    """True when eventType is present but is a JSON number, boolean, array or object.

    The struct parser turns any such value into text, so its kind is read
    from a variant parse. That parse runs only for the rare records whose
    event type text is not a known type, since ``when`` skips the rest.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.eventType", "variant"))
    return F.when(
        event_type.isNotNull() & ~event_type.isin(*KNOWN_EVENT_TYPES),
        F.coalesce(kind != F.lit("STRING"), F.lit(False)),
    ).otherwise(F.lit(False))


PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _money_text_not_decimal(value: Column, text: Column) -> Column:
    """True when an amount is a JSON string that is not a plain decimal number.

    The decimal parser is lenient with quoted amounts: it drops commas
    ("12,50" would become 1250) and accepts exponents. So each present
    amount is also read as ``text``; text that is not a plain decimal is
    malformed when the field is a JSON string, while a JSON number token
    (whose text may be in exponent form) is fine. The kind is read only
    for the rare amounts whose text is not plain.
    """
    parsed = F.try_parse_json(value)
    return _any([
        F.coalesce(
            F.when(
                text[f].isNotNull() & ~text[f].rlike(PLAIN_DECIMAL),
                F.schema_of_variant(F.try_variant_get(parsed, f"$.{f}", "variant")) == F.lit("STRING"),
            ),
            F.lit(False),
        )
        for f, _ in EVENT_MONEY_FIELDS
    ])


def pin(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    A filter on a derived column is normally pushed below the projection
    that derives it, with the expression copied into the filter; for a
    JSON parse that means parsing every record again, once per field the
    filter reads. Exploding a one-element array puts a Generate node in
    between, which filters cannot cross, so the parse happens once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def one_object(value: Column) -> Column:
    """Whether the text holds one JSON object and nothing else.

    The parser stops at the end of the first object. In a flat object that is
    the first closing brace, so only text with an earlier one, in a string or
    before more text, is parsed again as the single element of an array.
    """
    text = F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.try_variant_get(inside, "$[0]", "variant").isNotNull() & F.try_variant_get(inside, "$[1]", "variant").isNull()
    whole = text.startswith("{") & text.endswith("}") & ((F.instr(text, "}") == F.length(text)) | single)
    return F.coalesce(whole, F.lit(False))


def decode(records: DataFrame) -> DataFrame:
    """Add ``malformed`` and the typed envelope columns to distinct records.

    Ids are lower-cased, money is rounded half-up to eight places by the
    decimal parser, the event type is kept verbatim and the event time
    becomes a timestamp. Malformed records have every decoded column null.
    Unknown fields are ignored; absent and null fields are alike.
    """
    parsed = pin(records, "_e", F.from_json(F.col("value"), ENVELOPE, _JSON_OPTIONS))
    e = F.col("_e")
    has_money = _any([e[f].isNotNull() for f, _ in EVENT_MONEY_FIELDS])
    parsed = pin(parsed, "_m", F.when(has_money, F.from_json(F.col("value"), _MONEY_TEXT)))
    bad_id = _any([e[f].isNotNull() & ~is_uuid(e[f]) for f, _ in EVENT_ID_FIELDS])
    bad_currency = e["currency"].isNotNull() & ~e["currency"].isin(*CURRENCIES)
    malformed = (
        ~one_object(F.col("value")) | e.isNull() | e["_corrupt"].isNotNull() | bad_id | bad_currency
        | _event_type_not_string(F.col("value"), e["eventType"])
        | _money_text_not_decimal(F.col("value"), F.col("_m"))
    )
    out = pin(parsed, "malformed", malformed)
    ok = ~F.col("malformed")
    cols = {}
    for f, c in EVENT_ID_FIELDS:
        cols[c] = F.when(ok, F.lower(e[f]))
    for f, c in EVENT_MONEY_FIELDS:
        cols[c] = F.when(ok, e[f])
    cols["event_type"] = F.when(ok, e["eventType"])
    cols["currency"] = F.when(ok, e["currency"])
    cols["occurred_at"] = F.when(ok, F.timestamp_millis(e["occurredAtEpochMs"]))
    return out.select(*records.columns, "malformed", *[cols[c].alias(c) for c in EVENT_COLUMNS])


def partition_key_reason(decoded: DataFrame) -> Column:
    """BAD_PARTITION_KEY unless the record key is exactly the lower-case customer id."""
    bad = F.col("customer_id").isNull() | F.col("key").isNull() | (F.col("key") != F.col("customer_id"))
    return F.when(bad, F.lit("BAD_PARTITION_KEY"))


def command_kind(event_type: Column) -> Column:
    """ORDER or CASH by exact event type; null for anything else."""
    return F.when(event_type.isin(*ORDER_EVENT_TYPES), F.lit("ORDER")).when(event_type.isin(*CASH_EVENT_TYPES), F.lit("CASH"))


REQUIRED = {
    "ORDER": ["reference_id", "currency", "settled_cash_account_id", "reserved_cash_account_id", "unsettled_cash_buys_account_id"],
    "ORDER_CREATED": ["held_amount"],
    "VA_CREDITED": ["event_id", "settled_cash_account_id", "brokerage_omnibus_account_id", "currency", "amount"],
    "WITHDRAWAL_REQUESTED": [
        "withdrawal_id", "settled_cash_account_id", "settlement_pending_account_id", "brokerage_omnibus_account_id", "currency", "amount",
    ],
    "WITHDRAWAL_CONFIRMED": ["callback_id", "withdrawal_id"],
    "WITHDRAWAL_REJECTED": ["callback_id", "withdrawal_id"],
}


def field_reason() -> Column:
    """INVALID_FIELD for a missing required field or an amount below 1e-8.

    Every event needs the customer id; order events need the order's
    reference, currency and three accounts. A fill's own id and amount are
    judged later, after the order's existence and ownership.
    """
    et = F.col("event_type")

    def missing(cols):
        return _any([F.col(c).isNull() for c in cols])

    order_missing = et.isin(*ORDER_EVENT_TYPES) & missing(REQUIRED["ORDER"])
    typed_missing = _any([(et == t) & missing(cols) for t, cols in REQUIRED.items() if t != "ORDER"])
    small = _any([F.col(c).isNotNull() & (F.col(c) < F.lit(MIN_AMOUNT).cast(MONEY)) for _, c in EVENT_MONEY_FIELDS])
    bad = F.col("customer_id").isNull() | order_missing | typed_missing | small
    return F.when(bad, F.lit("INVALID_FIELD"))


def fill_fields_missing() -> Column:
    return (F.col("event_type") == "ORDER_FILL") & (F.col("fill_id").isNull() | F.col("fill_amount").isNull())


def classify(records: DataFrame) -> DataFrame:
    """Decode and run every stateless check; ``reason`` is the first failure or null."""
    d = decode(records)
    kind = command_kind(F.col("event_type"))
    reason = (
        F.when(F.col("malformed"), F.lit("MALFORMED_EVENT"))
        .otherwise(F.coalesce(
            partition_key_reason(d),
            F.when(kind.isNull(), F.lit("UNSUPPORTED_EVENT_TYPE")),
            field_reason(),
        ))
    )
    return d.withColumn("command_kind", kind).withColumn("reason", reason).withColumn(
        "fill_fields_missing", F.coalesce(fill_fields_missing(), F.lit(False))
    )


def error_hash(reason: Column) -> Column:
    """First 16 hex digits of the SHA-256 of the reason."""
    return F.substring(sha256_hex(reason), 1, 16)


def dead_letter_event_id(value: Column) -> Column:
    """The lower-cased eventId when the value is a JSON object and eventId a UUID."""
    probe = F.from_json(value, _OBJECT_PROBE, _JSON_OPTIONS)
    ok = one_object(value) & probe.isNotNull() & probe["_corrupt"].isNull() & is_uuid(probe["eventId"])
    return F.when(ok, F.lower(probe["eventId"]))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Refused records with their original key and value, reason and error hash."""
    refused = classified.where(F.col("reason").isNotNull())
    return refused.select(
        "topic", "partition", "offset", "key", "value", "reason", error_hash(F.col("reason")).alias("error_hash"),
        dead_letter_event_id(F.col("value")).alias("event_id"),
    )


def broker_messages(letters: DataFrame) -> DataFrame:
    """Dead letters in the form that a Kafka broker takes, with the headers that say why; a null header is left out."""
    header = lambda name, value: F.when(value.isNotNull(), F.struct(F.lit(name).alias("key"), F.encode(value, "UTF-8").alias("value")))
    headers = F.array_compact(F.array(
        header("x-dlq-reason", F.col("dlq_reason")), header("x-dlq-stack-hash", F.col("dlq_stack_hash")), header("x-event-id", F.col("event_id")),
        header("x-dlq-message", F.concat(F.lit("refused by the ledger: "), "dlq_reason")),
    ))
    return letters.select(F.col("dlq_topic").alias("topic"), "partition", "key", "value", headers.alias("headers"))


COMMAND_COLUMNS = ["topic", "partition", "offset", "record_time", "command_kind"] + EVENT_COLUMNS + ["fill_fields_missing"]


def commands(classified: DataFrame) -> DataFrame:
    """Records that pass every stateless check, as typed ledger commands."""
    return classified.where(F.col("reason").isNull()).select(*COMMAND_COLUMNS)
