-- The product mart 'before' and 'after' the feedback feed is taken in.
-- uses: rating_measures
SELECT state, product_id, reviews AS total_reviews, customers AS unique_reviewers, avg_rating,
       ifnull(stars[5], 0)::BIGINT AS five_star_count,
       ifnull(stars[4], 0)::BIGINT AS four_star_count,
       ifnull(stars[3], 0)::BIGINT AS three_star_count,
       ifnull(stars[2], 0)::BIGINT AS two_star_count,
       ifnull(stars[1], 0)::BIGINT AS one_star_count,
       positive AS positive_count, neutral AS neutral_count, negative AS negative_count,
       positive_pct, negative_pct, commented AS commented_count, comment_rate_pct,
       first_day AS first_review_date, last_day AS last_review_date,
       CASE WHEN avg_rating >= 4 THEN 'Loved' WHEN avg_rating >= 3 THEN 'Mixed'
            ELSE 'Struggling' END AS product_sentiment
FROM rating_measures
WHERE grain = 'product'
