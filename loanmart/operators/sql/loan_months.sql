-- uses: silver_loans
SELECT
    s.*,
    count(*) OVER loan_month AS source_rows,
    count(DISTINCT s) OVER loan_month > 1 AS has_conflict
FROM silver_loans s
WHERE loan_id IS NOT NULL
WINDOW loan_month AS (PARTITION BY loan_id, snapshot_date)
QUALIFY 1 = row_number() OVER (
    loan_month ORDER BY
        overdue_amt DESC, customer_id DESC NULLS LAST, loan_start_date DESC NULLS LAST, tenure DESC,
        installment_num DESC, loan_amt DESC, due_amt DESC, paid_amt DESC, balance DESC
)
