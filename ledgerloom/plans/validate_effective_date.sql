-- Commands dated after the UTC day they were processed.
SELECT seq, NOT (effective_date > CAST(processed_at AS DATE)) AS in_range,
       CASE WHEN effective_date > CAST(processed_at AS DATE) THEN 'INVALID_POSTING_STRUCTURE' END AS reason
FROM posting_commands WHERE effective_date IS NOT NULL
