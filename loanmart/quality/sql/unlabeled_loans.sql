-- uses: silver_loans, gold_labels
WITH loans AS (
    SELECT
        loan_id, min(mob) AS first_mob, max(mob) AS last_mob,
        max(snapshot_date) AS last_snapshot_date,
        any_value(loan_start_date ORDER BY snapshot_date DESC, loan_start_date DESC) AS started,
        any_value(if(tenure > 0, tenure, NULL) ORDER BY snapshot_date DESC, tenure DESC) AS term,
        max(snapshot_date) FILTER (
            balance <= 0 AND overdue_amt <= 0 AND paid_amt::DOUBLE * tenure > 1.5 * loan_amt::DOUBLE
        ) AS paid_off_on
    FROM silver_loans ANTI JOIN gold_labels USING (loan_id)
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
)
SELECT
    loan_id, first_mob, last_mob, last_snapshot_date,
    (date_trunc('month', started) + INTERVAL 6 MONTH)::DATE AS label_month,
    CASE
        WHEN term < 6 THEN 'ended_early'
        WHEN paid_off_on = last_snapshot_date AND coalesce(paid_off_on < label_month, last_mob < 6)
            THEN 'ended_early'
        WHEN label_month IS NULL THEN 'start_unknown'
        WHEN label_month < DATE '2023-01-01' THEN 'seen_too_late'
        WHEN label_month >= DATE '2025-12-01' THEN 'too_young'
        ELSE 'month_missing'
    END AS reason
FROM loans
