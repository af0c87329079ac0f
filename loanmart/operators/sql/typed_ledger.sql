-- uses: typed_ledger_rows
SELECT * EXCLUDE (origin, message_id, sent_at, raw) FROM typed_ledger_rows WHERE origin = 'ledger'
