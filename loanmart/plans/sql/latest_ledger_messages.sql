-- uses: silver_ledger_rows
SELECT * EXCLUDE (origin, message_id, sent_at), message_id
FROM silver_ledger_rows
WHERE origin = 'feed' AND loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, snapshot_date ORDER BY sent_at DESC, message_id DESC
)
