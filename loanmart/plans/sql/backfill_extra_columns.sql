-- uses: silver_loans, silver_customers
WITH required AS (
    SELECT 'loan_ledger' AS target_table, list(column_name) AS wanted FROM (DESCRIBE loan_ledger)
    UNION ALL SELECT 'customer_attributes', list(column_name) FROM (DESCRIBE customer_attributes)
    UNION ALL SELECT 'customer_financials', list(column_name) FROM (DESCRIBE customer_financials)
), files AS (
    SELECT
        target_table, wanted, uploaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_second,
        [l FOR l IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
            IF l <> ''] AS lines
    FROM extract_files JOIN required USING (target_table)
), headed AS (
    SELECT
        * EXCLUDE (lines), [trim(lower(n), ' "') FOR n IN split(lines[1], ',')] AS header,
        replace(unnest(lines[2:]), chr(13), ' ') || ',' AS line
    FROM files
), records AS (
    SELECT *, [
        nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1)
    ] AS cells, if(
        target_table = 'loan_ledger',
        (SELECT list(column_name) FROM (DESCRIBE silver_loans)),
        (SELECT list(column_name) FROM (DESCRIBE silver_customers))
    ) AS own
    FROM headed
    WHERE list_has_all(header, wanted) AND regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+')
), bound AS (
    SELECT
        target_table, is_second,
        cells[list_position(header, 'loan_id')] AS loan_id,
        cells[list_position(header, 'customer_id')] AS customer_id,
        TRY_CAST(regexp_extract(
            cells[list_position(header, 'snapshot_date')], '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1
        ) AS DATE) AS written,
        CASE WHEN year(written) > 0 THEN written END AS snapshot_date,
        [
            {column_name: n, cell_text: cells[list_position(header, n)]}
            FOR n IN list_distinct(header)
            IF n <> '' AND NOT list_contains(own, n) AND cells[list_position(header, n)] IS NOT NULL
        ] AS extras
    FROM records
    WHERE len(cells) = len(header)
), silver AS (
    SELECT 'silver_loans' AS table_name, loan_id, customer_id, snapshot_date, extras
    FROM bound
    WHERE target_table = 'loan_ledger'
        AND day(snapshot_date) = 1 AND year(snapshot_date) BETWEEN 2023 AND 2025
    QUALIFY is_second = max(is_second) OVER (PARTITION BY snapshot_date)
    UNION ALL
    SELECT 'silver_customers', NULL, customer_id, snapshot_date, list_concat(a.extras, f.extras)
    FROM (FROM bound WHERE is_second AND target_table = 'customer_attributes') a
    LEFT JOIN (FROM bound WHERE is_second AND target_table = 'customer_financials') f
        USING (customer_id, snapshot_date)
)
SELECT * EXCLUDE (extras), unnest(if(len(extras) > 0, extras, [NULL]), recursive := true)
FROM silver
