-- The distance function counts bytes, so each pair's letters are first renamed to single-byte ones.
WITH people AS (
    SELECT customer_id, date_of_birth, country_code, string_split(lower(first_name || ' ' || last_name), '') AS letters
    FROM stg_customers
    WHERE first_name <> '' AND last_name <> '' AND country_code <> '')
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
    levenshtein(spelt[1], spelt[2]) AS name_distance
FROM people AS a
JOIN people AS b USING (date_of_birth, country_code), LATERAL (
    SELECT list_distinct(a.letters || b.letters) AS alphabet,
        list_transform([a.letters, b.letters], lambda name: list_aggregate(
            list_transform(name, lambda letter: chr(list_position(alphabet, letter))), 'string_agg', '')) AS spelt)
WHERE a.customer_id < b.customer_id AND name_distance <= 2
