-- Credits and titles per person and category.
-- needs: clean_credits
SELECT nconst, category, count(*) AS credits, count(DISTINCT tconst) AS titles
FROM clean_credits GROUP BY nconst, category
