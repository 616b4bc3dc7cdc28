-- Rows breaking key, reference, vocabulary or positive-amount rules.
SELECT DISTINCT * FROM (
    SELECT 'accounts' AS table_name, 'ACCOUNT_NATURAL_KEY' AS rule, a.id AS row_key
    FROM accounts a JOIN (SELECT customer_id, type, currency FROM accounts GROUP BY ALL HAVING COUNT(*) > 1) d
      ON d.customer_id = a.customer_id AND d.type = a.type AND d.currency = a.currency
    UNION ALL
    SELECT 'accounts', 'ACCOUNT_VOCAB', id FROM accounts
    WHERE COALESCE(currency IN ('AED', 'SAR', 'USD', 'KWD', 'EGP'), FALSE) = FALSE OR COALESCE(status IN ('ACTIVE', 'CLOSED'), FALSE) = FALSE
    UNION ALL
    SELECT 'journal_entries', 'JOURNAL_ACCOUNT_FK', j.id FROM journal_entries j WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = j.account_id)
    UNION ALL
    SELECT 'journal_entries', 'JOURNAL_VOCAB', id FROM journal_entries
    WHERE COALESCE(direction IN ('DEBIT', 'CREDIT'), FALSE) = FALSE OR COALESCE(currency IN ('AED', 'SAR', 'USD', 'KWD', 'EGP'), FALSE) = FALSE
    UNION ALL
    SELECT 'journal_entries', 'JOURNAL_AMOUNT', id FROM journal_entries WHERE COALESCE(amount > 0, FALSE) = FALSE
    UNION ALL
    SELECT 'account_balances', 'BALANCE_ACCOUNT_FK', b.account_id FROM account_balances b WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = b.account_id)
    UNION ALL
    SELECT 'order_states', 'ORDER_VOCAB', reference_id FROM order_states
    WHERE COALESCE(state IN ('HOLD', 'PARTIALLY_FILLED', 'FILLED', 'CANCELLED', 'REJECTED'), FALSE) = FALSE
       OR COALESCE(currency IN ('AED', 'SAR', 'USD', 'KWD', 'EGP'), FALSE) = FALSE
    UNION ALL
    SELECT 'withdrawal_requests', 'WITHDRAWAL_RULES', id FROM withdrawal_requests
    WHERE COALESCE(status IN ('PENDING', 'CONFIRMED', 'REJECTED', 'TIMED_OUT'), FALSE) = FALSE
       OR COALESCE(currency IN ('AED', 'SAR', 'USD', 'KWD', 'EGP'), FALSE) = FALSE OR COALESCE(amount > 0, FALSE) = FALSE
    UNION ALL
    SELECT 'reconciliation_issues', 'ISSUE_FINGERPRINT_KEY', i.issue_id
    FROM reconciliation_issues i JOIN (
        SELECT issue_type, issue_fingerprint FROM reconciliation_issues
        WHERE issue_type IS NOT NULL AND issue_fingerprint IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
    ) d ON d.issue_type = i.issue_type AND d.issue_fingerprint = i.issue_fingerprint
)
