-- Raw title rows per title type and how many pass the movie rules.
SELECT titleType, count(*) AS rows,
       count(*) FILTER (WHERE titleType = 'movie' AND (tconst IS NOT NULL AND tconst <> '') AND (primaryTitle IS NOT NULL AND primaryTitle <> '')
                        AND coalesce(TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) BETWEEN 1900 AND 2025, false)) AS kept
FROM title_basics GROUP BY titleType
