-- uses: gold_features
SELECT name AS feature
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (customer_id))) FROM gold_features) ON COLUMNS(*))
