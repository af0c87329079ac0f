-- uses: typed_ledger_rows, default_months
WITH landed AS (
    SELECT raw.* EXCLUDE (origin, message_id, sent_at, snapshot_date), snapshot_date
    FROM typed_ledger_rows SEMI JOIN default_months USING (snapshot_date)
    WHERE origin = 'ledger'
)
SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), snapshot_date FROM landed
