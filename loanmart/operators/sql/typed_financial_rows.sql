-- The rows of the financials and their feed, typed but not repaired; `raw` keeps each row's text.
WITH delivered AS (
    SELECT 'extract' AS origin, * FROM customer_financials
    UNION ALL BY NAME SELECT 'feed' AS origin, * FROM financials_feed
), scrubbed AS (
    SELECT delivered AS raw, * REPLACE (
        replace(annual_income, '_', '') AS annual_income,
        replace(num_of_loan, '_', '') AS num_of_loan,
        replace(num_of_delayed_payment, '_', '') AS num_of_delayed_payment,
        replace(changed_credit_limit, '_', '0') AS changed_credit_limit,
        replace(outstanding_debt, '_', '') AS outstanding_debt,
        replace(amount_invested_monthly, '_', '') AS amount_invested_monthly
    )
    FROM delivered
), cells AS (
    SELECT
        origin, message_id, sent_at, raw,
        nullif(COLUMNS('customer_id|type_of_loan|credit_mix|credit_history_age|^payment_'), ''),
        CASE WHEN NOT contains(snapshot_date, '0000-') THEN
            TRY_CAST(regexp_extract(snapshot_date, '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE)
        END AS snapshot_date,
        regexp_extract(
            COLUMNS('^num_|^delay_|income|month|_rate$|_limit$|_debt$|_ratio$'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        )
    FROM scrubbed
)
SELECT
    origin, message_id, sent_at, raw, snapshot_date,
    COLUMNS('customer_id|type_of_loan|credit_mix|credit_history_age|^payment_'),
    TRY_CAST(trunc(TRY_CAST(COLUMNS('^num_|^delay_') AS DOUBLE)) AS INT),
    nullif(nullif(
        TRY_CAST(COLUMNS('income|month|_rate$|_limit$|_debt$|_ratio$') AS FLOAT), 'inf'), '-inf'),
    nullif(nullif(
        TRY_CAST(COLUMNS('.*(income|salary|debt|emi|balance).*') AS DOUBLE), 'inf'), '-inf'
    ) AS "exact_\1"
FROM cells
