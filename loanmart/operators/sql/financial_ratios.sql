-- uses: financial_records
SELECT customer_id, snapshot_date, debt_to_income_ratio, income_to_emi_ratio, emi_to_balance_ratio
FROM financial_records
WHERE origin = 'extract'
