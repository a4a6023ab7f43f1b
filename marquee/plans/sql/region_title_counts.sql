-- Alternate titles and title ids per region.
-- needs: clean_alternate_titles
SELECT region, count(*) AS akas, count(DISTINCT titleId) AS titles FROM clean_alternate_titles GROUP BY region
