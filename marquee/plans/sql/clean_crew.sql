-- Cleaned crew: one row per tconst, id lists split at commas.
SELECT tconst, CASE WHEN (directors IS NULL OR directors = '') THEN []::VARCHAR[] ELSE string_split(directors, ',') END AS directors, CASE WHEN (writers IS NULL OR writers = '') THEN []::VARCHAR[] ELSE string_split(writers, ',') END AS writers
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY directors ASC NULLS FIRST, writers ASC NULLS FIRST) AS rn
    FROM title_crew
    WHERE (tconst IS NOT NULL AND tconst <> '')
) WHERE rn = 1
