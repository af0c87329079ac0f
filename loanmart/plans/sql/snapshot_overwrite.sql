-- uses: silver_ledger_rows
WITH restated AS (FROM silver_ledger_rows WHERE origin = 'restated')
SELECT * EXCLUDE (origin, message_id, sent_at)
FROM silver_ledger_rows
WHERE origin = if(snapshot_date IN (SELECT snapshot_date FROM restated), 'restated', 'ledger')
