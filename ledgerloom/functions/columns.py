"""Scalar column expressions: signed amounts, ids, hashes and business dates."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import MONEY, WIDE_MONEY

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: Column | str) -> Column:
    """Back to ``decimal(20,8)``; sums widen the type and must be narrowed again."""
    return _c(c).cast(MONEY)


def as_wide_money(c: Column | str) -> Column:
    return _c(c).cast(WIDE_MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def signed_amount(direction: Column | str = "direction", amount: Column | str = "amount") -> Column:
    """DEBIT adds and CREDIT subtracts, for every account type; null otherwise."""
    d, a = _c(direction), _c(amount)
    return F.when(d == "DEBIT", a).when(d == "CREDIT", -a).cast(MONEY)


def debit_amount(direction: Column | str = "direction", amount: Column | str = "amount") -> Column:
    return F.when(_c(direction) == "DEBIT", _c(amount))


def credit_amount(direction: Column | str = "direction", amount: Column | str = "amount") -> Column:
    return F.when(_c(direction) == "CREDIT", _c(amount))


def money_sum(c: Column | str, wide: bool = False) -> Column:
    """Exact sum, 0 for no rows, cast back to the money type."""
    s = F.coalesce(F.sum(_c(c)), F.lit(0))
    return s.cast(WIDE_MONEY if wide else MONEY)


def is_uuid(c: Column | str) -> Column:
    """8-4-4-4-12 hex digits in any case."""
    return _c(c).rlike(UUID_PATTERN)


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(_c(c), 256)


def fingerprint(issue_type: str, *subject: Column | str) -> Column:
    """Issue fingerprint: SHA-256 of ``{type}|{subject}``, parts joined by ``|``."""
    parts = [F.lit(issue_type)] + [_c(s) for s in subject]
    return sha256_hex(F.concat_ws("|", *parts))


def plain_decimal(c: Column | str) -> Column:
    """A decimal as plain text with exactly eight fraction digits, never exponent form.

    The text is the same in every session; a cast to string would write zero
    as ``0E-8`` where ANSI mode is off.
    """
    return F.regexp_replace(F.format_number(_c(c).cast(WIDE_MONEY), 8), ",", "")


def run_uuid(text: str) -> str:
    """What :func:`name_uuid` gives for ``text``, as a plain value."""
    return str(uuid.UUID(bytes=hashlib.md5(text.encode()).digest(), version=3))


def trade_date(settlement_date: Column | str) -> Column:
    """Two weekdays before the date, skipping Saturday and Sunday (no holidays).

    ``weekday`` is 0 for Monday; Monday and Tuesday go back four days, Sunday
    three, and every other day two.
    """
    d = _c(settlement_date)
    back = F.element_at(F.array(*[F.lit(x) for x in (4, 4, 2, 2, 2, 2, 3)]), F.weekday(d) + 1)
    return F.date_sub(d, back)


def due_date(fill_date: Column | str) -> Column:
    """First date whose trade date is ``fill_date``; weekend fills never fall due.

    Monday to Thursday fall due two days later (Thursday on the Saturday,
    which already maps back to it), Friday four days later on the Tuesday.
    """
    d = _c(fill_date)
    wd = F.weekday(d)
    return F.when(wd <= 3, F.date_add(d, 2)).when(wd == 4, F.date_add(d, 4))


def name_uuid(text: Column | str) -> Column:
    """A name-based (version 3) UUID of ``text``: MD5, version digit 3, variant bits 10.

    Ids derived this way are the same on every retry of a job, unlike
    random ones.
    """
    h = F.md5(_c(text))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )
