-- uses: loan_months
SELECT *, CASE
    WHEN dpd IS NULL THEN 'unknown'
    WHEN dpd >= 90 THEN '90+'
    WHEN dpd >= 60 THEN '60-89'
    WHEN dpd >= 30 THEN '30-59'
    WHEN dpd >= 1 THEN '1-29'
    ELSE 'current'
END AS bucket
FROM loan_months
