-- Live feedback rows that break a rule.
-- uses: clean_accounts
SELECT *
FROM (SELECT _row AS feedback_row_id,
             (customer_id IN (SELECT account_id FROM clean_accounts)) IS NOT TRUE AS bad_customer,
             regexp_matches(product_id, '[^ ]') IS NOT TRUE AS bad_product,
             (rating BETWEEN 1 AND 5) IS NOT TRUE AS bad_rating,
             (feedback_date <= _synced::DATE) IS NOT TRUE AS bad_date
      FROM user_feedback
      WHERE _deleted IS NOT TRUE)
WHERE bad_customer OR bad_product OR bad_rating OR bad_date
