-- uses: loan_months
WITH RECURSIVE overdue AS (
    FROM loan_months WHERE overdue_amt > 0
), spells AS (
    SELECT b.*, b.snapshot_date AS start_date
    FROM overdue b
    ANTI JOIN overdue a
        ON a.loan_id = b.loan_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
    UNION ALL
    SELECT b.*, a.start_date
    FROM spells a
    JOIN overdue b ON a.loan_id = b.loan_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
), episodes AS (
    SELECT
        loan_id, start_date, max(snapshot_date) AS end_date, count(*)::INT AS months_in_arrears,
        max(overdue_amt) AS peak_overdue, max(dpd) AS worst_dpd
    FROM spells
    GROUP BY ALL
)
SELECT *, (
    SELECT CASE coalesce(min(date_diff('month', e.end_date, snapshot_date)), 0)
        WHEN 0 THEN 'open' WHEN 1 THEN 'cured' ELSE 'gap' END
    FROM loan_months m
    WHERE m.loan_id = e.loan_id AND m.snapshot_date > e.end_date
) AS outcome
FROM episodes e
