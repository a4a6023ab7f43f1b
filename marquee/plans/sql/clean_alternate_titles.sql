-- Cleaned alternate titles: one row per (titleId, integer ordering).
SELECT titleId, TRY_CAST(NULLIF(regexp_extract(ordering, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS ordering, trim(title, ' ') AS title,
       CASE WHEN (region IS NULL OR region = '') THEN 'unknown' ELSE region END AS region,
       language, CASE WHEN (types IS NULL OR types = '') THEN NULL ELSE string_split(types, ',') END AS types, isOriginalTitle
FROM (
    SELECT *, row_number() OVER (PARTITION BY titleId, TRY_CAST(NULLIF(regexp_extract(ordering, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) ORDER BY ordering ASC NULLS FIRST, title ASC NULLS FIRST, region ASC NULLS FIRST, language ASC NULLS FIRST, types ASC NULLS FIRST, attributes ASC NULLS FIRST, isOriginalTitle ASC NULLS FIRST) AS rn
    FROM title_akas
    WHERE (titleId IS NOT NULL AND titleId <> '') AND (title IS NOT NULL AND title <> '')
) WHERE rn = 1
