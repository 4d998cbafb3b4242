WITH owners AS (
    SELECT DISTINCT associate, regexp_replace(lower(associate), (SELECT space FROM white), '', 'g') AS form
    FROM queued WHERE associate IS NOT NULL
),
strangers AS (
    SELECT person AS agent, regexp_replace(lower(person), (SELECT space FROM white), '', 'g') AS form, count(*) AS calls
    FROM calls WHERE person IS NOT NULL AND person NOT IN (SELECT associate FROM owners) GROUP BY person
),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
candidates AS (
    SELECT agent, associate, calls, s.form AS sought, o.form AS known,
           coalesce(array_to_string(list_distinct(regexp_extract_all(s.form || o.form, '(?s).')), ''), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM strangers s JOIN owners o ON length(o.form) BETWEEN length(s.form) - 2 AND length(s.form) + 2
)
SELECT agent, associate,
       levenshtein(translate(sought, alphabet, bytes), translate(known, alphabet, bytes))::INTEGER AS distance, calls
FROM candidates
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY agent ORDER BY distance, associate) = 1
