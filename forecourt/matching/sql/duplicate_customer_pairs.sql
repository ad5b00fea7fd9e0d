-- uses: customers_clean
-- levenshtein counts bytes, so each character of a pair is first replaced by a one-byte stand-in.
WITH named AS (
    SELECT id, dob, regexp_extract_all(regexp_replace(lower(customer_name), ' +', ' ', 'g'), '(?s).') AS letters
    FROM customers_clean
    WHERE dob > DATE '1900-01-01' AND customer_name <> ''
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, dob, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a
    JOIN named b USING (dob)
    WHERE a.id < b.id
)
SELECT id_a, id_b, dob, levenshtein(
           array_to_string(list_transform(one, lambda letter: chr(list_position(alphabet, letter))), ''),
           array_to_string(list_transform(other, lambda letter: chr(list_position(alphabet, letter))), '')
       )::INT AS edits
FROM pairs
WHERE edits <= 2
