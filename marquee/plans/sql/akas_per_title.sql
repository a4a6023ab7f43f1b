-- Alternate titles, regions and languages per cleaned movie.
-- needs: clean_titles, clean_alternate_titles
SELECT t.tconst, coalesce(a.akas, 0) AS akas, coalesce(a.regions, 0) AS regions, coalesce(a.languages, 0) AS languages
FROM clean_titles t
LEFT JOIN (SELECT titleId, count(*) AS akas, count(DISTINCT region) AS regions, count(DISTINCT language) AS languages
           FROM clean_alternate_titles GROUP BY titleId) a ON a.titleId = t.tconst
