-- uses: ledger_feed_merge, silver_ledger_rows
SELECT
    loan_id, customer_id, if(dpd >= 30, 1, 0) AS label, '30dpd_6mob' AS label_def, snapshot_date,
    snapshot_date IN (
        SELECT snapshot_date
        FROM silver_ledger_rows
        WHERE loan_id IS NOT NULL AND sent_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
    ) AS refreshed
FROM ledger_feed_merge
WHERE mob = 6
