-- uses: silver_ledger_rows
SELECT * EXCLUDE (origin, message_id, sent_at) FROM silver_ledger_rows WHERE origin = 'ledger'
