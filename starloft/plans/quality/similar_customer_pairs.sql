-- DuckDB's distance counts bytes, so each pair's code points are first renamed to ASCII characters.
WITH people AS (
    SELECT customer_id, city_id, string_split(regexp_replace(lower(full_name), '[ \t\xA0]', '', 'g'), '') AS letters,
        CASE WHEN regexp_full_match(birth_date, ' *(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) *') AND birth_date NOT LIKE '%0000%'
            THEN try_strptime(trim(birth_date), ['%Y-%m-%d', '%d.%m.%Y'])::DATE END AS born
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, city_id, born AS birth_date,
        a.letters AS name_a, b.letters AS name_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (city_id, born)
    WHERE a.customer_id < b.customer_id AND born <> '1900-01-01' AND a.letters[1] <> '' AND b.letters[1] <> ''
)
SELECT customer_a, customer_b, city_id, birth_date,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_b], '')
    )::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
