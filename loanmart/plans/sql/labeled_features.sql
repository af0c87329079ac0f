-- uses: loan_months, customer_feature_history
WITH labeled AS (
    FROM loan_months
    WHERE mob = 6
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id)
)
SELECT
    l.loan_id, l.customer_id, l.loan_start_date, l.snapshot_date AS label_date,
    if(l.dpd >= 30, 1, 0) AS label, h.valid_from AS feature_date,
    h.* EXCLUDE (customer_id, valid_from, valid_to, is_current)
FROM labeled l
LEFT JOIN customer_feature_history h
    ON h.customer_id = l.customer_id
    AND h.valid_from <= l.loan_start_date
    AND (h.is_current OR l.loan_start_date < h.valid_to)
