-- uses: upload_files, good_upload_records
WITH named AS (
    SELECT upload_id, record_no, target_table, header, cells, unnest(wanted) AS column_name
    FROM upload_files JOIN good_upload_records USING (upload_id)
    WHERE missing_columns = ''
), bound AS (
    SELECT * EXCLUDE (header, cells), cells[list_position(header, column_name)] AS cell FROM named
)
FROM bound PIVOT (
    first(cell) FOR column_name IN (
        loan_id, customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
        overdue_amt, balance, snapshot_date, name, age, ssn, occupation, annual_income,
        monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
        type_of_loan, delay_from_due_date, num_of_delayed_payment, changed_credit_limit,
        num_credit_inquiries, credit_mix, outstanding_debt, credit_utilization_ratio,
        credit_history_age, payment_of_min_amount, total_emi_per_month, amount_invested_monthly,
        payment_behaviour, monthly_balance
    )
)
