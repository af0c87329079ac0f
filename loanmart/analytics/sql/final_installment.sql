-- uses: silver_loans
SELECT *, if(dpd >= 30, 1, 0) AS dpd_flag
FROM silver_loans
WHERE loan_start_date < '2024-01-01' AND installment_num = 10
