-- Negative ratings by live accounts, with whom to tell.
-- uses: clean_accounts
SELECT _row AS feedback_row_id, account_id, account_name, owner_id, product_id, f.rating,
       feedback_date
FROM user_feedback f
JOIN clean_accounts ON account_id = customer_id
WHERE _deleted IS NOT TRUE AND f.rating <= 2
