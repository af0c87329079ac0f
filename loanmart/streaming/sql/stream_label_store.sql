-- uses: latest_ledger_messages
SELECT
    loan_id, customer_id, if(dpd >= 30, 1, 0) AS label, '30dpd_6mob' AS label_def, snapshot_date,
    message_id
FROM latest_ledger_messages
WHERE mob = 6
