-- First use, duplicate or collision of each non-blank idempotency key.
WITH c AS (SELECT * FROM posting_commands WHERE idempotency_key IS NOT NULL AND NOT regexp_full_match(idempotency_key, '\s*')),
m AS (SELECT idempotency_key, MIN(seq) AS f_seq FROM c GROUP BY 1),
f AS (SELECT m.idempotency_key, m.f_seq, c.event_type AS f_type, c.reference_id AS f_ref FROM m JOIN c ON c.seq = m.f_seq)
SELECT c.seq,
       CASE WHEN l.idempotency_key IS NOT NULL THEN
                CASE WHEN c.event_type IS NOT DISTINCT FROM l.event_type AND c.reference_id IS NOT DISTINCT FROM l.reference_id THEN 'DUPLICATE' ELSE 'IDEMPOTENCY_COLLISION' END
            WHEN c.seq = f.f_seq THEN 'FIRST'
            WHEN c.event_type IS NOT DISTINCT FROM f.f_type AND c.reference_id IS NOT DISTINCT FROM f.f_ref THEN 'DUPLICATE'
            ELSE 'IDEMPOTENCY_COLLISION' END AS status,
       CASE WHEN l.idempotency_key IS NOT NULL AND c.event_type IS NOT DISTINCT FROM l.event_type AND c.reference_id IS NOT DISTINCT FROM l.reference_id
            THEN l.entry_group_id END AS entry_group_id,
       CASE WHEN l.idempotency_key IS NULL THEN f.f_seq END AS first_seq
FROM c LEFT JOIN ledger_postings l ON l.idempotency_key = c.idempotency_key JOIN f ON f.idempotency_key = c.idempotency_key
