-- uses: gold_labels
SELECT count(*) AS row_count, count(DISTINCT [customer_id]) AS distinct_customers FROM gold_labels
