-- uses: silver_loans, label_definition_grid
WITH labels AS (
    SELECT label_def, loan_id, max(label) AS label FROM label_definition_grid GROUP BY ALL
), outcomes AS (
    SELECT loan_id, max(if(dpd >= 30, 1, 0)) AS bad FROM silver_loans WHERE mob = 10 GROUP BY ALL
)
SELECT
    label_def, count(*) AS loans, sum(label)::BIGINT AS labeled_bad,
    sum(bad)::BIGINT AS finally_bad, sum(label * bad)::BIGINT AS caught,
    caught / nullif(labeled_bad, 0) AS label_precision,
    caught / nullif(finally_bad, 0) AS label_recall
FROM labels JOIN outcomes USING (loan_id)
GROUP BY label_def
