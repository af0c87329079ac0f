-- uses: typed_ledger
SELECT
    CASE
        WHEN snapshot_date IS NULL THEN 'no_date'
        WHEN snapshot_date NOT BETWEEN '2023-01-01' AND '2025-12-01' THEN 'out_of_range'
        WHEN day(snapshot_date) <> 1 THEN 'not_month_first'
        ELSE 'loaded'
    END AS fate,
    date_trunc('month', snapshot_date)::DATE AS snapshot_month,
    count(*) AS source_rows,
    coalesce(sum(balance::DOUBLE), 0) AS source_balance,
    if(fate = 'loaded', source_rows, 0) AS silver_rows,
    if(fate = 'loaded', source_balance, 0) AS silver_balance
FROM typed_ledger
GROUP BY fate, snapshot_month
