-- uses: dated_features
FROM (
    SELECT customer_id, snapshot_date, COLUMNS(* EXCLUDE (customer_id, snapshot_date))::DOUBLE
    FROM dated_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, snapshot_date))))
