"""Column expressions shared by the ledger operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from ledgerloom.functions.columns import (
    as_money,
    as_wide_money,
    credit_amount,
    debit_amount,
    due_date,
    fingerprint,
    is_uuid,
    money_sum,
    name_uuid,
    plain_decimal,
    sha256_hex,
    signed_amount,
    trade_date,
    zero_money,
)
