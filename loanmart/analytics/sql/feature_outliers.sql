-- uses: dated_feature_values
WITH quartiles AS (
    SELECT
        feature,
        list(value ORDER BY value NULLS LAST)[(count(value) + 3) // 4] AS q1,
        list(value ORDER BY value NULLS LAST)[(3 * count(value) + 3) // 4] AS q3
    FROM dated_feature_values
    GROUP BY feature
)
SELECT
    customer_id, snapshot_date, feature, value AS feature_value,
    q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM dated_feature_values JOIN quartiles USING (feature)
WHERE q1 <> q3 AND value NOT BETWEEN lower_fence AND upper_fence
