-- Credits, titles and people per category.
-- needs: clean_credits
SELECT category, count(*) AS credits, count(DISTINCT tconst) AS titles, count(DISTINCT nconst) AS people
FROM clean_credits GROUP BY category
