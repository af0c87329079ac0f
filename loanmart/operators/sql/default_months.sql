SELECT month::DATE AS snapshot_date
FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(month)
