-- Cleaned movies: one row per tconst, the smallest raw row winning.
SELECT tconst, titleType, array_to_string(list_transform(string_split(regexp_replace(lower(trim(primaryTitle, ' ')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS primaryTitle,
       originalTitle, isAdult, startYear, runtimeMinutes, genres
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY genres ASC NULLS FIRST, titleType ASC NULLS FIRST, primaryTitle ASC NULLS FIRST, originalTitle ASC NULLS FIRST, isAdult ASC NULLS FIRST, startYear ASC NULLS FIRST, endYear ASC NULLS FIRST, runtimeMinutes ASC NULLS FIRST) AS rn
    FROM title_basics
    WHERE titleType = 'movie' AND (tconst IS NOT NULL AND tconst <> '') AND (primaryTitle IS NOT NULL AND primaryTitle <> '')
      AND TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) BETWEEN 1900 AND 2025
) WHERE rn = 1
