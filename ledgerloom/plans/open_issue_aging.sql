-- Unresolved issues by type, severity and age since first seen, at 2026-12-01T00:00:00Z.
WITH a AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(first_seen_at) AS age_us FROM reconciliation_issues
    WHERE NOT COALESCE(resolved, FALSE)
)
SELECT issue_type, severity,
       CASE WHEN age_us < 86400000000 THEN 'UNDER_1D' WHEN age_us < 7 * 86400000000 THEN '1D_TO_7D'
            WHEN age_us < 30 * 86400000000 THEN '7D_TO_30D' ELSE 'OVER_30D' END AS age_band,
       COUNT(*) AS issues, SUM(CAST(occurrence_count AS BIGINT)) AS occurrences, MIN(first_seen_at) AS oldest_first_seen_at
FROM a GROUP BY ALL
