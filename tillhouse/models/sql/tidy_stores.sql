-- Every bronze store row with an id, with standardised text and numbered from the newest.
SELECT store.* REPLACE (
    regexp_replace(store_name, padding, '', 'g') AS store_name,
    regexp_replace(address, padding, '', 'g') AS address,
    regexp_replace(manager_name, padding, '', 'g') AS manager_name,
    lower(regexp_replace(store_type, padding, '', 'g')) AS store_type,
    upper(regexp_replace(state_province, padding, '', 'g')) AS state_province,
    upper(regexp_replace(country_code, padding, '', 'g')) AS country_code,
    upper(regexp_replace(region, padding, '', 'g')) AS region,
    list_reduce(list_transform(regexp_extract_all(lower(regexp_replace(city, padding, '', 'g')), one_word),
        lambda word: upper(word[1]) || word[2:]), lambda text, word: text || word) AS city)
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
        _ingested_at DESC, store_name DESC, store_type DESC, address DESC, city DESC, state_province DESC,
        country_code DESC, region DESC, timezone DESC, square_footage DESC, open_date DESC, close_date DESC,
        is_active DESC, manager_name DESC, _source_system DESC) AS age
    FROM raw_stores
    WHERE store_id IS NOT NULL) AS store, (
    SELECT '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$' AS padding,
        '.*?(?:[\s\v\x85\p{Z}!-&(-/:-@\[-`{-~]|$)' AS one_word)
