-- uses: labeled_features
FROM (
    SELECT
        COLUMNS(* EXCLUDE (loan_id, customer_id, loan_start_date, label_date, feature_date))::DOUBLE
    FROM labeled_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
