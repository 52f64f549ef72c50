-- The changes of the customer feed with standardised text.
SELECT account.* REPLACE (
    titled[1] AS first_name, titled[2] AS last_name, titled[3] AS city, bare[4] AS address_line1,
    lower(bare[5]) AS email, lower(bare[6]) AS gender, if(loyalty_tier <> '', lower(bare[7]), 'none') AS loyalty_tier,
    upper(bare[8]) AS state_province, upper(bare[9]) AS postal_code, upper(bare[10]) AS country_code)
FROM feed_changes AS account, LATERAL (
    SELECT
        list_transform(
            [first_name, last_name, city, address_line1, email, gender, loyalty_tier, state_province, postal_code,
                country_code],
            lambda text: regexp_replace(text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS bare,
        list_transform(bare[:3], lambda name: list_reduce(list_transform(
            regexp_extract_all(lower(name), '.*?(?:[\s\v\x85\p{Z}!-&(-/:-@\[-`{-~]|$)'),
            lambda word: upper(word[1]) || word[2:]), lambda text, word: text || word)) AS titled)
