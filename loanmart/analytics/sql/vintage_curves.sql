-- uses: silver_loans
SELECT
    date_trunc('month', loan_start_date)::DATE AS vintage,
    mob, count(*) AS loan_rows, count(*) FILTER (dpd >= 30) AS bad_rows,
    bad_rows / loan_rows AS bad_rate,
    sum(if(dpd >= 30, balance::DOUBLE, 0)) / nullif(sum(loan_amt::DOUBLE), 0) AS bad_balance_rate
FROM silver_loans
WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob
