-- Each upload's header names and record lines, and the columns that it lacks.
WITH required AS (
    SELECT 'loan_ledger' AS target_table, column_name FROM (DESCRIBE loan_ledger)
    UNION ALL SELECT 'customer_attributes', column_name FROM (DESCRIBE customer_attributes)
    UNION ALL SELECT 'customer_financials', column_name FROM (DESCRIBE customer_financials)
), targets AS (
    SELECT target_table, list(column_name ORDER BY column_name) AS wanted FROM required GROUP BY ALL
), split AS (
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> ''
    ) AS lines
    FROM csv_uploads LEFT JOIN targets USING (target_table)
), headed AS (
    SELECT *, coalesce([trim(lower(n), ' "') FOR n IN split(lines[1], ',')], []) AS header
    FROM split
)
SELECT
    *,
    lines[2:] AS records,
    CASE WHEN wanted IS NOT NULL THEN
        coalesce(array_to_string([c FOR c IN wanted IF NOT list_contains(header, c)], ','), '')
    END AS missing_columns
FROM headed
