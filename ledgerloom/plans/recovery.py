"""Recovery jobs: lost tables and broken postings restored from the journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import journal as jr
from ledgerloom.operators import recovery as rc
from ledgerloom.plans.reconciliation import AS_OF, merge_issues, periodic_findings, run_id
from ledgerloom.session import job_dir
from ledgerloom.sources.sinks import append_postings, materialize, write_table
from ledgerloom.sources.tables import Tables


def restore_ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the order, withdrawal and accepted-key tables from the journal and the accounts alone.

    Writes the three tables and returns the state of each order and withdrawal.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "restore_ledger_state", root)
    states = materialize(spark, rc.with_parties(rc.restored_states(t.journal_entries), t.journal_entries, t.accounts), out + "/states")
    write_table(rc.restored_orders(states), out + "/order_states")
    write_table(rc.restored_withdrawals(states), out + "/withdrawal_requests")
    write_table(rc.restored_keys(t.journal_entries), out + "/ledger_postings")
    return states.select("kind", "id", "state", "amount", "filled_amount", "updated_at")


def correct_broken_postings(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Complete the postings that lost a leg, then reconcile the corrected journal.

    Correcting legs are appended to a journal store of their own, each once;
    stored legs and snapshots stay as they are. What reconciliation still
    finds is merged into the issue table.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "correct_broken_postings", root)
    found = materialize(spark, rc.broken_postings(t.journal_entries, t.account_balances, t.accounts), out + "/found")
    legs = materialize(spark, rc.correcting_legs(found, t.journal_entries, as_of), out + "/legs")
    append_postings(legs, out + "/journal", "correction", key="id")
    corrected = t.having(journal_entries=jr.with_legs(t.journal_entries, legs))
    left = materialize(spark, periodic_findings(corrected, as_of), out + "/issues")
    merge_issues(spark, root, left, run_id("CORRECTION", as_of), as_of)
    return found
