-- uses: loan_months
WITH arrears AS (
    SELECT
        snapshot_date, customer_id, count(*) AS overdue_loans,
        sum(overdue_amt::DOUBLE) AS total_arrears
    FROM loan_months
    WHERE overdue_amt > 0 AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    snapshot_date,
    row_number() OVER (same_date ORDER BY total_arrears DESC, customer_id)::INT AS arrears_rank,
    customer_id, overdue_loans, total_arrears,
    total_arrears / sum(total_arrears) OVER same_date AS arrears_share
FROM arrears
WINDOW same_date AS (PARTITION BY snapshot_date)
QUALIFY arrears_rank <= 20
