-- The chance of default within 2,000 months stands in for the chance of default at any time.
-- uses: loan_months
WITH RECURSIVE depths AS (
    SELECT *, least(greatest(installments_missed, 0), 6) AS depth
    FROM loan_months
    WHERE dpd IS NOT NULL
), steps AS (
    SELECT
        a.tenure, a.depth, b.depth AS next_depth, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY a.tenure, a.depth) AS share
    FROM depths a
    JOIN depths b ON a.loan_id = b.loan_id AND a.snapshot_date + INTERVAL 1 MONTH = b.snapshot_date
    WHERE a.depth BETWEEN 1 AND 5
    GROUP BY a.tenure, a.depth, b.depth
), arrivals AS (
    SELECT 1 AS months, tenure, depth, share AS chance FROM steps WHERE next_depth = 6
    UNION ALL
    SELECT months + 1, s.tenure, s.depth, sum(share * chance)
    FROM arrivals a JOIN steps s ON s.tenure = a.tenure AND s.next_depth = a.depth
    WHERE months < 2000 AND chance > 1e-18
    GROUP BY months, s.tenure, s.depth
)
SELECT tenure, depth, moves, coalesce(chance, 0) AS default_chance
FROM (SELECT tenure, depth, sum(moves)::BIGINT AS moves FROM steps GROUP BY ALL)
LEFT JOIN (SELECT tenure, depth, sum(chance) AS chance FROM arrivals GROUP BY ALL)
    USING (tenure, depth)
