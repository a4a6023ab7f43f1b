-- Raw title rows the movie cleaner drops, with the first broken rule.
SELECT * FROM (
    SELECT *, CASE
        WHEN titleType IS NULL OR titleType <> 'movie' THEN 'not_movie'
        WHEN (tconst IS NULL OR tconst = '') THEN 'blank_id'
        WHEN (primaryTitle IS NULL OR primaryTitle = '') THEN 'blank_title'
        WHEN NOT coalesce(TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) BETWEEN 1900 AND 2025, false) THEN 'bad_year'
    END AS reason
    FROM title_basics
) WHERE reason IS NOT NULL
