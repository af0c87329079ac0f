-- uses: roll_rates, bucketed_loan_months
WITH RECURSIVE buckets AS (
    SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown']) AS bucket
), chances AS (
    SELECT
        from_bucket, to_bucket,
        sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_bucket) AS chance
    FROM roll_rates
    GROUP BY from_bucket, to_bucket
    UNION ALL
    SELECT bucket, bucket, if(bucket IN (SELECT from_bucket FROM roll_rates), 0, 1) FROM buckets
), latest AS (
    FROM bucketed_loan_months QUALIFY snapshot_date = max(snapshot_date) OVER ()
), forecast AS (
    SELECT 0 AS months_ahead, bucket AS dpd_bucket, count(loan_id)::DOUBLE AS expected_loans
    FROM buckets LEFT JOIN latest USING (bucket)
    GROUP BY bucket
    UNION ALL
    SELECT months_ahead + 1, to_bucket, sum(expected_loans * chance)
    FROM forecast JOIN chances ON from_bucket = dpd_bucket
    WHERE months_ahead < 6
    GROUP BY months_ahead, to_bucket
)
FROM forecast
