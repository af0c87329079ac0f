-- uses: silver_loans, latest_ledger_messages
SELECT * FROM latest_ledger_messages
UNION ALL BY NAME
SELECT * FROM silver_loans ANTI JOIN latest_ledger_messages USING (loan_id, snapshot_date)
