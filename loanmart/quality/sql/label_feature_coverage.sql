-- uses: gold_labels, silver_customers
WITH labels AS (
    SELECT
        snapshot_date,
        (SELECT count(*) FROM silver_customers c WHERE c.customer_id = l.customer_id) AS records,
        EXISTS (
            FROM silver_customers c
            WHERE c.customer_id = l.customer_id AND c.snapshot_date > l.snapshot_date
        ) AS has_future
    FROM gold_labels l
)
SELECT
    snapshot_date,
    count(*) AS label_rows,
    count(*) FILTER (records = 0) AS without_record,
    count(*) FILTER (records > 1) AS with_several,
    count(*) FILTER (has_future) AS with_future_record,
    sum(records)::BIGINT AS joined_rows
FROM labels
GROUP BY ALL
