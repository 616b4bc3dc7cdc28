-- Row count of each stored ledger table.
SELECT 'accounts' AS table_name, COUNT(*) AS row_count FROM accounts
UNION ALL SELECT 'journal_entries', COUNT(*) FROM journal_entries
UNION ALL SELECT 'ledger_postings', COUNT(*) FROM ledger_postings
UNION ALL SELECT 'account_balances', COUNT(*) FROM account_balances
UNION ALL SELECT 'order_states', COUNT(*) FROM order_states
UNION ALL SELECT 'withdrawal_requests', COUNT(*) FROM withdrawal_requests
UNION ALL SELECT 'settlement_batches', COUNT(*) FROM settlement_batches
UNION ALL SELECT 'reconciliation_issues', COUNT(*) FROM reconciliation_issues
