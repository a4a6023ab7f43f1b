-- Cleaned credits: one row per (tconst, nconst, integer ordering).
SELECT tconst, TRY_CAST(NULLIF(regexp_extract(ordering, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS ordering, nconst, trim(category, ' ') AS category,
       CASE WHEN (job IS NULL OR job = '') THEN NULL ELSE trim(job, ' ') END AS job,
       CASE WHEN (characters IS NULL OR characters = '') THEN NULL ELSE string_split(translate(characters, '[]"', ''), ',') END AS characters
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, nconst, TRY_CAST(NULLIF(regexp_extract(ordering, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) ORDER BY ordering ASC NULLS FIRST, category ASC NULLS FIRST, job ASC NULLS FIRST, characters ASC NULLS FIRST) AS rn
    FROM title_principals
    WHERE (tconst IS NOT NULL AND tconst <> '') AND (nconst IS NOT NULL AND nconst <> '') AND (category IS NOT NULL AND category <> '')
) WHERE rn = 1
