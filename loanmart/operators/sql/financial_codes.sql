-- uses: financial_records
SELECT customer_id, snapshot_date, COLUMNS('^years$|months$|_scale$|^is_payment')
FROM financial_records
WHERE origin = 'extract'
