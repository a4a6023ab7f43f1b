-- One raw alternate-title row per (titleId, ordering text).
SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle FROM (
    SELECT *, row_number() OVER (PARTITION BY titleId, ordering ORDER BY title ASC NULLS FIRST, region ASC NULLS FIRST, language ASC NULLS FIRST, types ASC NULLS FIRST, attributes ASC NULLS FIRST, isOriginalTitle ASC NULLS FIRST) AS rn FROM title_akas
) WHERE rn = 1
