-- uses: bucketed_loan_months
SELECT
    b.snapshot_date, a.bucket AS from_bucket, b.bucket AS to_bucket,
    count(*) AS loans, sum(a.balance::DOUBLE) AS from_balance,
    count(*) / sum(count(*)) OVER (PARTITION BY b.snapshot_date, a.bucket) AS roll_rate
FROM bucketed_loan_months a
JOIN bucketed_loan_months b
    ON a.loan_id = b.loan_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
GROUP BY b.snapshot_date, a.bucket, b.bucket
