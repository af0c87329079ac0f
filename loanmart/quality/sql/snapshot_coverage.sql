-- uses: default_months, typed_ledger
SELECT m.snapshot_date, count(t.snapshot_date) AS row_count, row_count = 0 AS is_missing
FROM default_months m LEFT JOIN typed_ledger t ON t.snapshot_date = m.snapshot_date
GROUP BY m.snapshot_date
