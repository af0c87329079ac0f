-- The rows of the ledger, its restatement and its feed under the silver rules.
-- uses: typed_ledger_rows, default_months
WITH filled AS (
    SELECT
        origin, message_id, sent_at, loan_id, customer_id, loan_start_date,
        coalesce(COLUMNS('tenure|_num$|_amt$|balance'), 0), snapshot_date
    FROM typed_ledger_rows SEMI JOIN default_months USING (snapshot_date)
)
SELECT
    *,
    installment_num AS mob,
    coalesce(TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INT), 0)
        AS installments_missed,
    CASE WHEN installments_missed BETWEEN 1 AND date_diff('month', DATE '0001-01-01', snapshot_date)
        THEN (snapshot_date - to_months(installments_missed))::DATE END AS first_missed_date,
    CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INT AS dpd
FROM filled
