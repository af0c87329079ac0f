-- uses: typed_financial_rows
WITH rules(column_name, zero_filled, clamped) AS (
    VALUES
        ('annual_income', false, false), ('monthly_inhand_salary', true, false),
        ('num_bank_accounts', true, true), ('num_credit_card', true, false),
        ('interest_rate', true, false), ('num_of_loan', false, false),
        ('delay_from_due_date', true, true), ('num_of_delayed_payment', false, true),
        ('changed_credit_limit', false, true), ('num_credit_inquiries', true, false),
        ('outstanding_debt', false, false), ('credit_utilization_ratio', true, false),
        ('total_emi_per_month', true, false), ('amount_invested_monthly', false, false),
        ('monthly_balance', true, false)
), numbers AS (
    SELECT
        to_json(raw) AS raw,
        if(num_of_loan = 0, 0, len(split(type_of_loan, ','))) AS recount,
        COLUMNS('^(num_|delay_|annual_|monthly_|interest|changed|outstanding|total|amount)|_ratio$')
            ::DOUBLE
    FROM typed_financial_rows
    WHERE origin = 'extract'
), cells AS (
    SELECT column_name, coalesce(raw ->> column_name, '') AS cell, value, recount
    FROM numbers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (raw, recount))))
)
SELECT
    column_name,
    count(*) FILTER (cell = '') AS missing_cells,
    count(*) FILTER (contains(cell, '_')) AS underscore_cells,
    count(*) FILTER (cell <> '' AND value IS NULL) AS unreadable_cells,
    count(cell) FILTER (zero_filled AND value IS NULL) AS zero_filled_cells,
    count(*) FILTER (clamped AND value <= -1) AS clamped_cells,
    count(*) FILTER (column_name = 'num_of_loan' AND value IS DISTINCT FROM recount)
        AS recounted_cells
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY ALL
