-- Legs dated in November 2026.
SELECT * FROM journal_entries WHERE effective_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
