-- uses: silver_loans
SELECT
    loan_id, customer_id, if(dpd >= days, 1, 0) AS label,
    format('{}dpd_{}mob', days, mob) AS label_def, snapshot_date
FROM (SELECT *, unnest([30, 60, 90]) AS days FROM silver_loans WHERE mob IN (3, 6, 9))
