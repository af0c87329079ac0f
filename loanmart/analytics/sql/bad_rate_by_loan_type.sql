-- uses: labeled_features, clean_financials
WITH items AS (
    SELECT l.loan_id, unnest(split(
        translate(f.type_of_loan, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ','
    )) AS item
    FROM labeled_features l
    JOIN clean_financials f ON f.customer_id = l.customer_id AND f.snapshot_date = l.feature_date
), listed AS (
    SELECT DISTINCT loan_id, trim(regexp_replace(trim(item, ' '), '^and ', ''), ' ') AS loan_type
    FROM items
    WHERE loan_type <> ''
)
SELECT loan_type, count(*) AS loans, sum(label)::BIGINT AS bad_loans, avg(label) AS bad_rate
FROM labeled_features LEFT JOIN listed USING (loan_id)
GROUP BY ALL
