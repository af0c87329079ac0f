-- uses: dated_feature_values
WITH baselines AS (
    SELECT feature, list(value ORDER BY value) AS sorted
    FROM dated_feature_values
    WHERE year(snapshot_date) = 2023 AND value IS NOT NULL
    GROUP BY ALL
), deciles AS (
    SELECT
        feature,
        list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM baselines
), periods AS (
    SELECT
        feature,
        if(year(snapshot_date) > 2023, date_trunc('quarter', snapshot_date), NULL)::DATE
            AS quarter_start,
        count(*) AS records,
        histogram(if(value IS NULL, -1, coalesce(len([c FOR c IN cuts IF c < value]), 0))) AS bins
    FROM dated_feature_values LEFT JOIN deciles USING (feature)
    WHERE year(snapshot_date) >= 2023
    GROUP BY ALL
), shares AS (
    SELECT * EXCLUDE (bins), greatest(bins[bin] / records, 0.0001) AS share
    FROM (SELECT *, unnest(range(-1, 10)) AS bin FROM periods)
)
SELECT feature, a.quarter_start, a.records, sum((a.share - e.share) * ln(a.share / e.share)) AS psi
FROM shares a LEFT JOIN (FROM shares WHERE quarter_start IS NULL) e USING (feature, bin)
WHERE a.quarter_start IS NOT NULL
GROUP BY ALL
