-- Live accounts whose name, ignoring case and punctuation, is that of an earlier account.
-- uses: clean_accounts
SELECT account_id, account_name, first(account_id) OVER namesakes AS original_account_id,
       host = first(host) OVER namesakes AS same_website,
       city = first(city) OVER namesakes AS same_city
FROM (SELECT *, regexp_replace(lower(account_name), '[^\pL\pN]', '', 'g') AS form,
             nullif(trim(split_part(regexp_replace(lower(trim(website, ' ')),
                                                   '^(https?://)?(www\.)?', ''), '/', 1), ' '), '')
                 AS host,
             nullif(lower(trim(billing_city, ' ')), '') AS city
      FROM clean_accounts)
WHERE form <> ''
WINDOW namesakes AS (PARTITION BY form ORDER BY created_at NULLS LAST, account_id)
QUALIFY account_id <> original_account_id
