-- Credits and distinct people per category and release decade.
-- needs: clean_credits, clean_titles
SELECT CAST(floor(TRY_CAST(NULLIF(regexp_extract(t.startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) / 10) * 10 AS INTEGER) AS decade, c.category,
       count(*) AS credits, count(DISTINCT c.nconst) AS people
FROM clean_credits c JOIN clean_titles t ON t.tconst = c.tconst
GROUP BY 1, 2
