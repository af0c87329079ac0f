-- uses: silver_loans
SELECT
    a.loan_id,
    (a.snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (min(b.snapshot_date) - INTERVAL 1 MONTH)::DATE AS gap_end,
    date_diff('month', a.snapshot_date, gap_end)::INT AS months_missing
FROM silver_loans a
JOIN silver_loans b ON a.loan_id = b.loan_id AND a.snapshot_date < b.snapshot_date
GROUP BY a.loan_id, a.snapshot_date
HAVING months_missing > 0
