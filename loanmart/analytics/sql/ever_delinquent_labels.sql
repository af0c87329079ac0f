-- uses: loan_months_so_far
SELECT
    loan_id, snapshot_date,
    if(dpd >= 30, 1, 0) AS label,
    max(if(past.dpd >= 30, 1, 0)) AS ever_label,
    count(*)::INT AS months_seen,
    max(past.dpd) AS worst_dpd,
    min(past.snapshot_date) FILTER (past.dpd >= 30) AS first_bad_date
FROM loan_months_so_far
WHERE mob = 6
GROUP BY ALL
