-- uses: silver_customers
SELECT * EXCLUDE (
    name, ssn, occupation, type_of_loan, credit_mix, credit_history_age, payment_of_min_amount,
    payment_behaviour, years, months
)
FROM silver_customers
