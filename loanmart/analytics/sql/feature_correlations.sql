-- uses: gold_features, feature_names
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS record, COLUMNS(* EXCLUDE (customer_id))::DOUBLE
    FROM gold_features
), cells AS (
    FROM numbered UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (record))))
), measured AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_rows,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.record = b.record AND a.feature < b.feature
    GROUP BY ALL
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM feature_names a JOIN feature_names b ON a.feature < b.feature
)
SELECT * REPLACE (coalesce(pair_rows, 0) AS pair_rows)
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)
