-- uses: clean_attributes, gold_labels
WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, ssn
    FROM clean_attributes
    WHERE customer_id IS NOT NULL AND regexp_full_match(ssn, '\d{3}-\d{2}-\d{6}')
), reached AS (
    SELECT customer_id, customer_id AS member FROM clean_attributes WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN holders a ON a.customer_id = r.member JOIN holders b ON b.ssn = a.ssn
), bad AS (
    SELECT customer_id AS member, sum(label) AS labels FROM gold_labels GROUP BY ALL
)
SELECT
    customer_id, min(member) AS group_id, count(*) AS group_size,
    coalesce(sum(labels), 0)::BIGINT AS group_bad_labels
FROM reached LEFT JOIN bad USING (member)
GROUP BY ALL
