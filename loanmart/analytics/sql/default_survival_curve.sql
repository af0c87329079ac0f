-- uses: loan_months
WITH loans AS (
    SELECT
        year(min(loan_start_date))::INT AS start_year,
        count(*) FILTER (dpd >= 30) > 0 AS is_default,
        if(is_default, min(mob) FILTER (dpd >= 30), max(mob)) AS mob
    FROM loan_months
    GROUP BY loan_id
), exits AS (
    SELECT
        e.start_year, e.mob, count(*) AS at_risk,
        count(*) FILTER (l.mob = e.mob AND is_default) AS defaulted,
        count(*) FILTER (l.mob = e.mob AND NOT is_default) AS censored
    FROM (SELECT DISTINCT start_year, mob FROM loans) e
    JOIN loans l ON l.start_year = e.start_year AND l.mob >= e.mob
    GROUP BY ALL
)
SELECT *, product(1 - defaulted / at_risk) OVER (PARTITION BY start_year ORDER BY mob) AS survival
FROM exits
