"""What the decision on a feed event records, and the rows of orders and withdrawals it leaves."""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerloom.operators.commands import OWNERSHIP_FIELDS
from ledgerloom.schemas import MONEY

ORDER_STRUCT = T.StructType([
    T.StructField("reference_id", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("held_amount", MONEY), T.StructField("filled_amount", MONEY), T.StructField("currency", T.StringType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("customer_id", T.StringType()),
    T.StructField("settled_cash_account_id", T.StringType()), T.StructField("reserved_cash_account_id", T.StringType()),
    T.StructField("unsettled_cash_buys_account_id", T.StringType()), T.StructField("unsettled_cash_sales_account_id", T.StringType()),
])
WITHDRAWAL_STRUCT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("settled_cash_account_id", T.StringType()), T.StructField("settlement_pending_account_id", T.StringType()),
    T.StructField("brokerage_omnibus_account_id", T.StringType()), T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("pending_since", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
])
LEG_STRUCT = T.StructType([
    T.StructField("leg_no", T.IntegerType()), T.StructField("account_id", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("amount", MONEY), T.StructField("currency", T.StringType()),
])
OUTCOME = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()), T.StructField("customer_id", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("command_kind", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("idempotency_key", T.StringType()), T.StructField("entry_group_id", T.StringType()),
    T.StructField("posting_reference_id", T.StringType()),
    T.StructField("breach_account_id", T.StringType()), T.StructField("shortfall", MONEY),
    T.StructField("legs", T.ArrayType(LEG_STRUCT)),
    T.StructField("order_after", ORDER_STRUCT), T.StructField("withdrawal_after", WITHDRAWAL_STRUCT),
])
ORDER_KEYS = [f.name for f in ORDER_STRUCT.fields]
WITHDRAWAL_KEYS = [f.name for f in WITHDRAWAL_STRUCT.fields]

# What an event must repeat exactly to speak about a stored order or withdrawal.
ORDER_TERMS = tuple(stored for _, stored in OWNERSHIP_FIELDS)
WITHDRAWAL_TERMS = (
    "amount", "currency", "customer_id", "brokerage_omnibus_account_id", "settled_cash_account_id", "settlement_pending_account_id",
)
