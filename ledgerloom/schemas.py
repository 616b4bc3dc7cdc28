"""Explicit schemas and closed vocabularies of the ledger tables.

Every reader applies one of these schemas; nothing is inferred. Money is
``decimal(20,8)``; identifiers are lower-case UUID strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 8)
WIDE_MONEY = T.DecimalType(30, 8)

# Currencies the ledger accepts; there is no conversion between them.
CURRENCIES = ("AED", "SAR", "USD", "KWD", "EGP")

# Account types whose balance may never go below zero.
FLOORED_TYPES = ("SETTLED_CASH", "RESERVED_CASH", "UNSETTLED_CASH_BUYS", "UNSETTLED_CASH_SALES", "SETTLEMENT_PENDING")
# The one account type without a floor, held per customer and currency.
OMNIBUS_TYPE = "BROKERAGE_OMNIBUS"
ACCOUNT_TYPES = FLOORED_TYPES + (OMNIBUS_TYPE,)
ACCOUNT_STATUSES = ("ACTIVE", "CLOSED")

DIRECTIONS = ("DEBIT", "CREDIT")

ORDER_EVENT_TYPES = ("ORDER_CREATED", "ORDER_FILL", "ORDER_CANCELLED", "ORDER_REJECTED")
CASH_EVENT_TYPES = ("VA_CREDITED", "WITHDRAWAL_REQUESTED", "WITHDRAWAL_CONFIRMED", "WITHDRAWAL_REJECTED")
OPEN_ORDER_STATES = ("HOLD", "PARTIALLY_FILLED")
ORDER_STATES = OPEN_ORDER_STATES + ("FILLED", "CANCELLED", "REJECTED")
WITHDRAWAL_STATUSES = ("PENDING", "CONFIRMED", "REJECTED", "TIMED_OUT")
BATCH_STATUSES = ("PENDING", "RUNNING", "DONE", "FAILED")
RUN_TYPES = ("PERIODIC", "BANK_DAILY", "SETTLEMENT")
RUN_STATUSES = ("RUNNING", "DONE", "FAILED")
ISSUE_TYPES = ("SNAPSHOT_MISMATCH", "JOURNAL_INVARIANT", "SETTLEMENT_SKIPPED", "BANK_STATEMENT_MISMATCH")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STR, TS, DATE, LONG, INT, BOOL = (
    T.StringType(), T.TimestampType(), T.DateType(), T.LongType(), T.IntegerType(), T.BooleanType(),
)

ACCOUNTS = _s(("id", STR), ("customer_id", STR), ("type", STR), ("currency", STR), ("status", STR), ("created_at", TS))

JOURNAL_ENTRIES = _s(
    ("id", STR), ("entry_group_id", STR), ("account_id", STR), ("direction", STR), ("amount", MONEY),
    ("currency", STR), ("event_type", STR), ("reference_id", STR), ("effective_date", DATE),
    ("created_at", TS), ("idempotency_key", STR), ("seq", LONG), ("leg_no", INT),
)

ACCOUNT_BALANCES = _s(("account_id", STR), ("balance", MONEY), ("version", LONG), ("last_entry_id", STR), ("updated_at", TS))

LEDGER_POSTINGS = _s(("idempotency_key", STR), ("entry_group_id", STR), ("event_type", STR), ("reference_id", STR), ("created_at", TS))

ORDER_STATES_T = _s(
    ("reference_id", STR), ("state", STR), ("held_amount", MONEY), ("filled_amount", MONEY), ("currency", STR),
    ("updated_at", TS), ("customer_id", STR), ("settled_cash_account_id", STR), ("reserved_cash_account_id", STR),
    ("unsettled_cash_buys_account_id", STR), ("unsettled_cash_sales_account_id", STR),
)

WITHDRAWAL_REQUESTS = _s(
    ("id", STR), ("customer_id", STR), ("settled_cash_account_id", STR), ("settlement_pending_account_id", STR),
    ("brokerage_omnibus_account_id", STR), ("amount", MONEY), ("currency", STR), ("status", STR),
    ("pending_since", TS), ("updated_at", TS),
)

LEDGER_EVENTS = _s(("topic", STR), ("partition", INT), ("offset", LONG), ("timestamp", TS), ("key", STR), ("value", STR))

LEG = T.StructType([
    T.StructField("account_id", STR), T.StructField("direction", STR),
    T.StructField("amount", MONEY), T.StructField("currency", STR),
])

POSTING_COMMANDS = _s(
    ("seq", LONG), ("processed_at", TS), ("idempotency_key", STR), ("event_type", STR), ("reference_id", STR),
    ("effective_date", DATE), ("legs", T.ArrayType(LEG, True)),
)

BANK_STATEMENTS = _s(("currency", STR), ("statement_date", DATE), ("total_settled_cash", WIDE_MONEY), ("received_at", TS))

SETTLEMENT_BATCHES = _s(
    ("batch_id", STR), ("settlement_date", DATE), ("status", STR), ("entries_processed", INT),
    ("started_at", TS), ("finished_at", TS), ("error_message", STR),
)

RECONCILIATION_RUNS = _s(
    ("run_id", STR), ("run_type", STR), ("status", STR), ("started_at", TS), ("finished_at", TS),
    ("mismatch_count", INT), ("invariant_violation_count", INT), ("error_message", STR),
)

RECONCILIATION_ISSUES = _s(
    ("issue_id", STR), ("run_id", STR), ("issue_type", STR), ("severity", STR), ("account_id", STR),
    ("reference_id", STR), ("details", STR), ("created_at", TS), ("resolved", BOOL), ("issue_fingerprint", STR),
    ("first_seen_at", TS), ("last_seen_at", TS), ("occurrence_count", INT),
)

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "journal_entries": JOURNAL_ENTRIES,
    "account_balances": ACCOUNT_BALANCES,
    "ledger_postings": LEDGER_POSTINGS,
    "order_states": ORDER_STATES_T,
    "withdrawal_requests": WITHDRAWAL_REQUESTS,
    "ledger_events": LEDGER_EVENTS,
    "posting_commands": POSTING_COMMANDS,
    "bank_statements": BANK_STATEMENTS,
    "settlement_batches": SETTLEMENT_BATCHES,
    "reconciliation_runs": RECONCILIATION_RUNS,
    "reconciliation_issues": RECONCILIATION_ISSUES,
}

# The eight stored ledger tables counted as control totals after a load.
STORED_TABLES = (
    "accounts", "journal_entries", "ledger_postings", "account_balances",
    "order_states", "withdrawal_requests", "settlement_batches", "reconciliation_issues",
)

# Field names of the flat JSON envelope on the inbound feed, with the
# snake_case column each decodes to.
EVENT_ID_FIELDS = (
    ("eventId", "event_id"), ("referenceId", "reference_id"), ("customerId", "customer_id"),
    ("settledCashAccountId", "settled_cash_account_id"), ("reservedCashAccountId", "reserved_cash_account_id"),
    ("unsettledCashBuysAccountId", "unsettled_cash_buys_account_id"),
    ("unsettledCashSalesAccountId", "unsettled_cash_sales_account_id"),
    ("settlementPendingAccountId", "settlement_pending_account_id"),
    ("brokerageOmnibusAccountId", "brokerage_omnibus_account_id"), ("withdrawalId", "withdrawal_id"),
    ("callbackId", "callback_id"), ("fillId", "fill_id"),
)
EVENT_MONEY_FIELDS = (
    ("amount", "amount"), ("heldAmount", "held_amount"), ("fillAmount", "fill_amount"), ("releaseAmount", "release_amount"),
)
