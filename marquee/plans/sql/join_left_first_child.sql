-- Cleaned movies with their first US alternate title.
-- needs: clean_titles, clean_alternate_titles
SELECT t.tconst, t.primaryTitle, a.alternate_title
FROM clean_titles t
LEFT JOIN (SELECT titleId AS k, title AS alternate_title FROM (
        SELECT titleId, title, row_number() OVER (PARTITION BY titleId ORDER BY ordering ASC NULLS FIRST, title) AS rn
        FROM clean_alternate_titles WHERE region = 'US') WHERE rn = 1) a ON a.k = t.tconst
