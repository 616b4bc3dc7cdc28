-- One row per posting command leg with its 0-based position and signed amount.
WITH x AS (
    SELECT seq, idempotency_key, event_type, reference_id, effective_date,
           UNNEST(legs) AS leg, generate_subscripts(legs, 1) - 1 AS leg_no
    FROM posting_commands WHERE legs IS NOT NULL
)
SELECT seq, CAST(leg_no AS INTEGER) AS leg_no, idempotency_key, event_type, reference_id, effective_date,
       leg.account_id AS account_id, leg.direction AS direction, leg.amount AS amount, leg.currency AS currency,
       CAST(CASE leg.direction WHEN 'DEBIT' THEN leg.amount WHEN 'CREDIT' THEN -leg.amount END AS DECIMAL(20,8)) AS signed_amount
FROM x
