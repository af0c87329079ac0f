SELECT
    nullif(customer_id, '') AS customer_id,
    nullif(name, '') AS name,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(
        regexp_replace(age, '[_-]', '', 'g'),
        '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
    ) AS DOUBLE)) AS INT) AS age,
    nullif(ssn, '') AS ssn,
    nullif(occupation, '') AS occupation,
    CASE WHEN NOT contains(snapshot_date, '0000-') THEN
        TRY_CAST(regexp_extract(snapshot_date, '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE)
    END AS snapshot_date
FROM customer_attributes
