-- uses: loan_months_so_far
WITH totals AS (
    SELECT
        loan_id, snapshot_date, dpd,
        sum(past.due_amt::DOUBLE) AS due, sum(past.paid_amt::DOUBLE) AS paid
    FROM loan_months_so_far
    GROUP BY ALL
)
SELECT
    a.loan_id, a.snapshot_date, a.dpd,
    min(b.snapshot_date) FILTER (b.due - a.paid > 0.5) AS oldest_unpaid_date,
    coalesce(a.snapshot_date - (oldest_unpaid_date - INTERVAL 1 MONTH)::DATE, 0)::INT AS history_dpd
FROM totals a JOIN totals b ON a.loan_id = b.loan_id AND b.snapshot_date <= a.snapshot_date
GROUP BY a.loan_id, a.snapshot_date, a.dpd
