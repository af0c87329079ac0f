-- Each loan month beside each of the loan's rows up to it, which lie `age` months back.
-- uses: loan_months
SELECT
    a.loan_id, a.snapshot_date, a.mob, a.dpd, b AS past,
    date_diff('month', b.snapshot_date, a.snapshot_date)::INT AS age
FROM loan_months a
JOIN loan_months b ON a.loan_id = b.loan_id AND b.snapshot_date <= a.snapshot_date
