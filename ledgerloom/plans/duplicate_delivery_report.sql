-- Re-read copies and resent payloads per topic and partition.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "value" FROM ledger_events),
per AS (SELECT topic, "partition", COUNT(*) AS rows, COUNT(DISTINCT "offset") AS records FROM ledger_events GROUP BY ALL),
resent AS (SELECT topic, "partition", SUM(n - 1) AS resent_records FROM (SELECT topic, "partition", "value", COUNT(*) AS n FROM d GROUP BY ALL) GROUP BY ALL)
SELECT per.topic, per."partition", rows, records, rows - records AS reread_rows, CAST(COALESCE(resent_records, 0) AS BIGINT) AS resent_records
FROM per LEFT JOIN resent USING (topic, "partition")
