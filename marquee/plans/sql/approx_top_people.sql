-- The hundred most credited people (exact counts).
-- needs: clean_credits
SELECT nconst, count(*) AS credits_approx FROM clean_credits GROUP BY nconst
ORDER BY credits_approx DESC, nconst LIMIT 100
