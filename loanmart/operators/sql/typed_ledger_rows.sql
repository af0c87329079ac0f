-- The rows of the ledger, its restatement and its feed, typed; `raw` keeps each row's text.
WITH delivered AS (
    SELECT 'ledger' AS origin, * FROM loan_ledger
    UNION ALL BY NAME SELECT 'restated' AS origin, * FROM ledger_restated
    UNION ALL BY NAME SELECT 'feed' AS origin, * FROM ledger_feed
), typed AS (
    SELECT
        origin, message_id, sent_at, delivered AS raw,
        nullif(COLUMNS('loan_id|customer_id'), ''),
        TRY_CAST(regexp_extract(COLUMNS('_date$'), '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE),
        regexp_extract(
            COLUMNS('tenure|_num$|_amt$|balance'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        )
    FROM delivered
)
SELECT
    origin, message_id, sent_at, raw, loan_id, customer_id,
    CASE WHEN year(loan_start_date) > 0 THEN loan_start_date END AS loan_start_date,
    TRY_CAST(trunc(TRY_CAST(COLUMNS('tenure|_num$') AS DOUBLE)) AS INT),
    nullif(nullif(TRY_CAST(COLUMNS('_amt$|balance') AS FLOAT), 'inf'), '-inf'),
    CASE WHEN year(snapshot_date) > 0 THEN snapshot_date END AS snapshot_date
FROM typed
