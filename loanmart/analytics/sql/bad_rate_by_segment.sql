-- uses: labeled_features
WITH segmented AS (
    SELECT
        CASE
            WHEN age BETWEEN 18 AND 29 THEN '18-29'
            WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 59 THEN '45-59'
            WHEN age BETWEEN 60 AND 100 THEN '60-100'
            ELSE 'unknown'
        END AS band,
        CASE credit_mix_scale
            WHEN 1 THEN 'bad' WHEN 2 THEN 'standard' WHEN 3 THEN 'good' ELSE 'unknown' END AS mix,
        CASE spending_scale WHEN 1 THEN 'low' WHEN 2 THEN 'high' ELSE 'unknown' END AS level,
        label
    FROM labeled_features
)
SELECT
    coalesce(band, 'all') AS age_band, coalesce(mix, 'all') AS credit_mix,
    coalesce(level, 'all') AS spending,
    count(*) AS loans, sum(label)::BIGINT AS bad_loans, avg(label) AS bad_rate
FROM segmented
GROUP BY CUBE (band, mix, level)
HAVING loans > 0
