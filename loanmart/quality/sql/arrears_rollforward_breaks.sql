-- uses: loan_months
SELECT
    b.loan_id, b.snapshot_date, b.overdue_amt,
    a.overdue_amt::DOUBLE + b.due_amt - b.paid_amt AS expected_overdue,
    b.balance,
    a.balance::DOUBLE - b.paid_amt AS expected_balance
FROM loan_months a
JOIN loan_months b ON a.loan_id = b.loan_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
WHERE abs(b.overdue_amt - expected_overdue) > 0.5 OR abs(b.balance - expected_balance) > 0.5
