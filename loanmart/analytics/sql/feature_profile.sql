-- uses: feature_names, dated_feature_values
SELECT
    feature,
    count(v.feature) - count(value) AS null_count,
    count(value) AS value_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value, max(value) AS max_value, favg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    list(value ORDER BY value NULLS LAST)[(count(value) + 1) // 2] AS median_value
FROM feature_names LEFT JOIN dated_feature_values v USING (feature)
GROUP BY feature
