-- uses: bucketed_loan_months
WITH totals AS (
    SELECT
        snapshot_date, coalesce(bucket, 'all') AS dpd_bucket, count(*) AS loans,
        sum(balance::DOUBLE) AS total_balance, sum(overdue_amt::DOUBLE) AS total_overdue,
        sum(due_amt::DOUBLE) AS total_due, sum(paid_amt::DOUBLE) AS total_paid
    FROM bucketed_loan_months
    GROUP BY snapshot_date, ROLLUP (bucket)
)
SELECT
    t.*,
    t.total_paid / nullif(t.total_due, 0) AS collection_rate,
    t.total_balance / nullif(whole.total_balance, 0) AS balance_share
FROM totals t JOIN (FROM totals WHERE dpd_bucket = 'all') whole USING (snapshot_date)
