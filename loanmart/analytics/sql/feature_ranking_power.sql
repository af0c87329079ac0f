-- The AUC is the Mann-Whitney statistic, from the bad loans' mid-ranks.
-- uses: feature_names, labeled_feature_values
WITH ranked AS (
    SELECT
        feature, label,
        (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
        sum(label) OVER up_to / nullif(sum(label) OVER whole, 0) AS bad_share,
        sum(1 - label) OVER up_to / nullif(sum(1 - label) OVER whole, 0) AS good_share
    FROM labeled_feature_values
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    count(*) FILTER (label = 0) AS good_loans,
    count(*) FILTER (label = 1) AS bad_loans,
    (sum(mid_rank * label) - bad_loans * (bad_loans + 1) / 2) / nullif(good_loans * bad_loans, 0)
        AS auc,
    max(abs(bad_share - good_share)) AS ks
FROM feature_names LEFT JOIN ranked USING (feature)
GROUP BY feature
