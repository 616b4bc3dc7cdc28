-- Snapshot balance of every account named by a posting command leg.
WITH ids AS (
    SELECT DISTINCT l.account_id
    FROM (SELECT UNNEST(legs) AS l FROM posting_commands) x
    WHERE l.account_id IS NOT NULL
)
SELECT ids.account_id, CAST(COALESCE(b.balance, 0) AS DECIMAL(20,8)) AS balance, b.account_id IS NOT NULL AS has_snapshot
FROM ids LEFT JOIN account_balances b ON b.account_id = ids.account_id
