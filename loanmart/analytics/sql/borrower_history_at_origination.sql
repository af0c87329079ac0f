-- uses: loan_months
WITH loans AS (
    SELECT DISTINCT ON (loan_id) loan_id, customer_id, loan_start_date
    FROM loan_months
    ORDER BY snapshot_date
)
SELECT
    l.loan_id, l.customer_id, l.loan_start_date,
    count(DISTINCT h.loan_id) AS prior_loans,
    count(DISTINCT h.loan_id) FILTER (h.dpd >= 30) AS prior_bad_loans,
    max(h.snapshot_date) FILTER (h.dpd >= 30) AS last_bad_date,
    max(h.dpd) AS worst_prior_dpd
FROM loans l
LEFT JOIN loan_months h ON h.customer_id = l.customer_id AND h.snapshot_date < l.loan_start_date
GROUP BY ALL
