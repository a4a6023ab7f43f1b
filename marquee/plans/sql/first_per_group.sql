-- First US alternate title per title id.
-- needs: clean_alternate_titles
SELECT k AS titleId, alternate_title FROM (SELECT titleId AS k, title AS alternate_title FROM (
        SELECT titleId, title, row_number() OVER (PARTITION BY titleId ORDER BY ordering ASC NULLS FIRST, title) AS rn
        FROM clean_alternate_titles WHERE region = 'US') WHERE rn = 1)
