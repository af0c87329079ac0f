-- uses: stream_silver_loans, silver_loans, customer_feature_history
SELECT
    m.message_id, m.loan_id, m.customer_id, m.snapshot_date, m.dpd, m.overdue_amt,
    h.credit_mix_scale, h.debt_to_income_ratio
FROM stream_silver_loans m
LEFT JOIN customer_feature_history h
    ON h.customer_id = m.customer_id
    AND h.valid_from <= m.snapshot_date
    AND (h.is_current OR m.snapshot_date < h.valid_to)
WHERE m.loan_id IS NOT NULL AND m.dpd >= 30 AND NOT EXISTS (
    FROM silver_loans s
    WHERE s.loan_id = m.loan_id AND s.dpd >= 30 AND s.snapshot_date <= m.snapshot_date
)
