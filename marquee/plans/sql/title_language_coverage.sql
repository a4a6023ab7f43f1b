-- Movies per original language with an alternate title in each region, zeros included.
-- needs: clean_titles
WITH akas AS (
    SELECT titleId AS tconst, CASE WHEN region IS NULL OR region = '' THEN 'unknown' ELSE region END AS region, language, isOriginalTitle
    FROM title_akas WHERE titleId <> '' AND title <> '' AND titleId IN (SELECT tconst FROM clean_titles)
), languages AS (
    SELECT DISTINCT t.tconst, a.language FROM clean_titles t
    LEFT JOIN (SELECT * FROM akas WHERE isOriginalTitle = '1' AND language <> '') a ON a.tconst = t.tconst
), covered AS (
    SELECT l.language, a.region, count(DISTINCT l.tconst) AS movies FROM languages l JOIN akas a ON a.tconst = l.tconst GROUP BY ALL
)
SELECT m.language AS original_language, r.region, m.movies, coalesce(c.movies, 0) AS covered, coalesce(c.movies, 0) / m.movies AS share
FROM (SELECT language, count(*) AS movies FROM languages GROUP BY ALL) m
CROSS JOIN (SELECT DISTINCT region FROM akas) r
LEFT JOIN covered c ON c.language IS NOT DISTINCT FROM m.language AND c.region = r.region
