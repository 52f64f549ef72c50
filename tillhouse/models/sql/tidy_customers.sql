-- Bronze customer rows with standardised text. Names and cities get a capital at the start of each word.
SELECT account.* REPLACE (
    list_reduce(list_transform(regexp_extract_all(lower(regexp_replace(first_name, padding, '', 'g')), one_word),
        lambda word: upper(word[1]) || word[2:]), lambda text, word: text || word) AS first_name,
    list_reduce(list_transform(regexp_extract_all(lower(regexp_replace(last_name, padding, '', 'g')), one_word),
        lambda word: upper(word[1]) || word[2:]), lambda text, word: text || word) AS last_name,
    list_reduce(list_transform(regexp_extract_all(lower(regexp_replace(city, padding, '', 'g')), one_word),
        lambda word: upper(word[1]) || word[2:]), lambda text, word: text || word) AS city,
    regexp_replace(address_line1, padding, '', 'g') AS address_line1,
    lower(regexp_replace(email, padding, '', 'g')) AS email,
    lower(regexp_replace(gender, padding, '', 'g')) AS gender,
    lower(regexp_replace(coalesce(nullif(loyalty_tier, ''), 'none'), padding, '', 'g')) AS loyalty_tier,
    upper(regexp_replace(state_province, padding, '', 'g')) AS state_province,
    upper(regexp_replace(postal_code, padding, '', 'g')) AS postal_code,
    upper(regexp_replace(country_code, padding, '', 'g')) AS country_code)
FROM ranked_customers AS account, (
    SELECT '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$' AS padding,
        '.*?(?:[\s\v\x85\p{Z}!-&(-/:-@\[-`{-~]|$)' AS one_word)
