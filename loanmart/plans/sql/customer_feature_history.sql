-- uses: dated_features
WITH versions AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) *
    FROM dated_features
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT
    customer_id,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to,
    valid_to IS NULL AS is_current,
    * EXCLUDE (customer_id, snapshot_date)
FROM versions
