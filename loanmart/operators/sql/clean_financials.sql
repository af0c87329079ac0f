-- uses: financial_records
SELECT * EXCLUDE (
    origin, message_id, sent_at, years, months, credit_history_months, spending_scale,
    value_payments_scale, credit_mix_scale, is_payment_min_amount_yes, is_payment_min_amount_no,
    debt_to_income_ratio, income_to_emi_ratio, emi_to_balance_ratio
)
FROM financial_records
WHERE origin = 'extract'
