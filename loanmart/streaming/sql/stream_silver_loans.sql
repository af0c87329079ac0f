-- uses: silver_ledger_rows
SELECT DISTINCT * EXCLUDE (origin, sent_at) FROM silver_ledger_rows WHERE origin = 'feed'
