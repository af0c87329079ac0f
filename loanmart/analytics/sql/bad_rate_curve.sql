-- uses: silver_loans
SELECT
    mob, count(*) AS loan_rows, count(*) FILTER (dpd >= 30) AS bad_rows,
    bad_rows / loan_rows AS bad_rate
FROM silver_loans
WHERE loan_start_date < '2024-01-01'
GROUP BY mob
