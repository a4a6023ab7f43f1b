-- Each title's acting cast in billing order.
-- needs: clean_credits
SELECT tconst, list(nconst ORDER BY ordering ASC NULLS FIRST, nconst) AS cast
FROM clean_credits WHERE category IN ('actor', 'actress', 'self') GROUP BY tconst
