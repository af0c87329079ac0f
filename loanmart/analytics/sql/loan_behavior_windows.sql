-- uses: loan_months_so_far
SELECT
    loan_id, snapshot_date,
    sum(past.paid_amt::DOUBLE) FILTER (age < 3)
        / nullif(sum(past.due_amt::DOUBLE) FILTER (age < 3), 0) AS paid_ratio_3m,
    count(*) FILTER (age < 6)::INT AS months_seen_6m,
    count(*) FILTER (age < 6 AND past.overdue_amt > 0)::INT AS overdue_months_6m,
    max(past.dpd) FILTER (age < 6) AS worst_dpd_6m,
    min(age) FILTER (past.overdue_amt > 0) AS months_since_overdue
FROM loan_months_so_far
GROUP BY ALL
