-- uses: clean_attributes, clean_financials
WITH counted AS (
    SELECT customer_id, snapshot_date, count(a) AS attribute_rows, count(f) AS financial_rows
    FROM (
        SELECT customer_id, snapshot_date, 1 AS a FROM clean_attributes
        UNION ALL BY NAME
        SELECT customer_id, snapshot_date, 1 AS f FROM clean_financials
    )
    GROUP BY ALL
), classified AS (
    SELECT *, CASE
        WHEN customer_id IS NULL OR snapshot_date IS NULL THEN 'null_key'
        WHEN financial_rows = 0 THEN 'no_financials'
        WHEN attribute_rows = 0 THEN 'no_attributes'
        WHEN attribute_rows + financial_rows > 2 THEN 'repeated'
    END AS issue
    FROM counted
)
SELECT
    * EXCLUDE (issue),
    attribute_rows * if(issue = 'repeated', financial_rows, 1) AS joined_rows,
    issue
FROM classified
WHERE issue IS NOT NULL
