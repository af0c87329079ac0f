-- uses: silver_loans
SELECT loan_id, customer_id, if(dpd >= 60, 1, 0) AS label, '60dpd_9mob' AS label_def, snapshot_date
FROM silver_loans
WHERE mob = 9
