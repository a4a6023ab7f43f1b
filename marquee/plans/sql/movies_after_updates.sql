-- Cleaned movies after all title updates: each title's newest delivery, or else its first load.
-- needs: clean_titles
WITH newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY loaded_at DESC, update_id DESC) AS place FROM title_updates WHERE tconst <> '') WHERE place = 1
)
SELECT *, CAST(NULL AS BIGINT) AS update_id FROM clean_titles WHERE tconst NOT IN (SELECT tconst FROM newest)
UNION ALL
SELECT tconst, titleType, array_to_string(list_transform(string_split(regexp_replace(lower(trim(primaryTitle, ' ')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
       originalTitle, isAdult, startYear, runtimeMinutes, genres, update_id
FROM newest
WHERE NOT withdrawn AND titleType = 'movie' AND primaryTitle <> ''
  AND TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) BETWEEN 1900 AND 2025
