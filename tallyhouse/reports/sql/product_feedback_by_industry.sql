-- Each product's reviews per industry of the accounts that wrote them.
-- uses: clean_accounts
SELECT product_id, industry, count(*) AS total_reviews,
       count(DISTINCT account_id) AS unique_reviewers,
       (200 * sum(f.rating) + sign(sum(f.rating)) * count(f.rating))
           // (2 * nullif(count(f.rating), 0)) / 100 AS avg_rating,
       (count(*) / sum(count(*)) OVER (PARTITION BY product_id) * 100)
           ::TEXT::DECIMAL(9, 1)::DOUBLE AS review_share_pct,
       CASE WHEN avg_rating >= 4 THEN 'Loved' WHEN avg_rating >= 3 THEN 'Mixed'
            ELSE 'Struggling' END AS product_sentiment
FROM user_feedback f
JOIN clean_accounts ON account_id = customer_id
WHERE _deleted IS NOT TRUE
GROUP BY product_id, industry
