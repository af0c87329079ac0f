-- The rows of the financials and their feed, cleaned and with their codes and ratios.
-- uses: typed_financial_rows
WITH durations AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(credit_history_age, '(\d+) Years', 1) AS INT) AS given_years,
        TRY_CAST(regexp_extract(credit_history_age, '(\d+) Months', 1) AS INT) AS given_months
    FROM typed_financial_rows
)
SELECT
    origin, message_id, sent_at, customer_id, annual_income,
    coalesce(monthly_inhand_salary, 0) AS monthly_inhand_salary,
    greatest(num_bank_accounts, 0) AS num_bank_accounts,
    coalesce(num_credit_card, 0) AS num_credit_card,
    coalesce(interest_rate, 0) AS interest_rate,
    CASE WHEN num_of_loan = 0 THEN 0 ELSE len(split(type_of_loan, ',')) END::INT AS num_of_loan,
    type_of_loan,
    greatest(delay_from_due_date, 0) AS delay_from_due_date,
    if(num_of_delayed_payment <= -1, 0, num_of_delayed_payment) AS num_of_delayed_payment,
    if(changed_credit_limit <= -1, 0, changed_credit_limit) AS changed_credit_limit,
    coalesce(num_credit_inquiries, 0) AS num_credit_inquiries,
    credit_mix, outstanding_debt,
    coalesce(credit_utilization_ratio, 0) AS credit_utilization_ratio,
    credit_history_age, payment_of_min_amount,
    coalesce(total_emi_per_month, 0) AS total_emi_per_month,
    amount_invested_monthly, payment_behaviour,
    coalesce(monthly_balance, 0) AS monthly_balance,
    snapshot_date,
    coalesce(given_years, 0) AS years,
    coalesce(given_months, 0) AS months,
    coalesce(TRY_CAST(12 * given_years::BIGINT + given_months AS INT), 0) AS credit_history_months,
    CASE regexp_extract(payment_behaviour, '(Low|High)_spent', 1)
        WHEN 'Low' THEN 1 WHEN 'High' THEN 2 ELSE 0 END AS spending_scale,
    CASE regexp_extract(payment_behaviour, '(Small|Medium|Large)_value_payments', 1)
        WHEN 'Small' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Large' THEN 3 ELSE 0
    END AS value_payments_scale,
    CASE credit_mix
        WHEN 'Bad' THEN 1 WHEN 'Standard' THEN 2 WHEN 'Good' THEN 3 ELSE 0 END AS credit_mix_scale,
    if(payment_of_min_amount = 'Yes', 1, 0) AS is_payment_min_amount_yes,
    if(payment_of_min_amount = 'No', 1, 0) AS is_payment_min_amount_no,
    coalesce(nullif(exact_debt / nullif(exact_income + 1, 0), 0), 0) AS debt_to_income_ratio,
    coalesce(nullif(exact_salary / nullif(coalesce(exact_emi, 0) + 1, 0), 0), 0)
        AS income_to_emi_ratio,
    coalesce(nullif(exact_emi / nullif(coalesce(exact_balance, 0) + 1, 0), 0), 0)
        AS emi_to_balance_ratio
FROM durations
