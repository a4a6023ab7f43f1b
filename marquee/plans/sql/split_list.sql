-- Raw director lists split at commas.
SELECT tconst, CASE WHEN (directors IS NULL OR directors = '') THEN []::VARCHAR[] ELSE string_split(directors, ',') END AS directors FROM title_crew
