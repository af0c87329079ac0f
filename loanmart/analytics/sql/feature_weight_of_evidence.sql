-- uses: labeled_features, labeled_feature_values
WITH features AS (
    SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted
    FROM labeled_feature_values
    GROUP BY ALL
), deciles AS (
    SELECT
        feature,
        list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM features
), bins AS (
    SELECT
        feature,
        if(value IS NULL, -1, len([c FOR c IN cuts IF c < value]))::INT AS bin_no,
        min(value) AS min_value, max(value) AS max_value,
        count(*) FILTER (label = 0) AS good_loans, count(*) FILTER (label = 1) AS bad_loans
    FROM labeled_feature_values JOIN deciles USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        (good_loans::DOUBLE + 0.5) / (SELECT nullif(sum(1 - label), 0) FROM labeled_features) AS g,
        (bad_loans::DOUBLE + 0.5) / (SELECT nullif(sum(label), 0) FROM labeled_features) AS b
    FROM bins
)
SELECT
    * EXCLUDE (g, b),
    ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
