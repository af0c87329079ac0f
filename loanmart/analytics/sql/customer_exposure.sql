-- uses: loan_months
WITH totals AS (
    SELECT
        customer_id, snapshot_date, count(*) AS loans, count(*) FILTER (dpd >= 30) AS bad_loans,
        sum(balance::DOUBLE) AS total_balance,
        sum(greatest(overdue_amt::DOUBLE, 0)) AS total_arrears,
        max(dpd) AS worst_dpd
    FROM loan_months
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, b.total_balance - a.total_balance AS balance_change
FROM totals b
LEFT JOIN totals a
    ON a.customer_id = b.customer_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
