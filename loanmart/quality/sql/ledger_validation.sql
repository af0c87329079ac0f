-- uses: typed_ledger_rows
WITH checked AS (
    SELECT raw, concat_ws(
        ',',
        CASE WHEN loan_id IS NULL OR customer_id IS NULL THEN 'missing_id' END,
        CASE WHEN loan_start_date IS NULL OR snapshot_date IS NULL THEN 'bad_date' END,
        CASE WHEN 7 > list_count(
            [tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance]
        ) THEN 'bad_number' END,
        CASE WHEN installment_num <> date_diff('month', loan_start_date, snapshot_date)
            THEN 'mob_mismatch' END,
        CASE WHEN overdue_amt > 0 AND due_amt <= 0 THEN 'overdue_without_due' END
    ) AS reasons
    FROM typed_ledger_rows
    WHERE origin = 'ledger'
)
SELECT raw.* EXCLUDE (origin, message_id, sent_at), reasons FROM checked WHERE reasons <> ''
