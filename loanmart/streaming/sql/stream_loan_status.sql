-- uses: loan_months
SELECT
    loan_id, customer_id, snapshot_date AS last_snapshot_date, mob, dpd, balance,
    count(*) OVER loan::INT AS months_seen,
    count(*) FILTER (dpd >= 30) OVER loan::INT AS bad_months,
    min(snapshot_date) FILTER (dpd >= 30) OVER loan AS first_bad_date
FROM loan_months
WINDOW loan AS (PARTITION BY loan_id)
QUALIFY snapshot_date = max(snapshot_date) OVER loan
