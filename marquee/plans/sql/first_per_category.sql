-- First-billed actor and actress per credited title.
-- needs: clean_credits
SELECT k.tconst, la.lead_actor, ls.lead_actress
FROM (SELECT DISTINCT tconst FROM clean_credits WHERE category IN ('actor', 'actress')) k
LEFT JOIN (SELECT tconst AS k, nconst AS lead_actor FROM (
        SELECT tconst, nconst, row_number() OVER (PARTITION BY tconst ORDER BY ordering ASC NULLS FIRST, nconst) AS rn
        FROM clean_credits WHERE category = 'actor') WHERE rn = 1) la ON la.k = k.tconst
LEFT JOIN (SELECT tconst AS k, nconst AS lead_actress FROM (
        SELECT tconst, nconst, row_number() OVER (PARTITION BY tconst ORDER BY ordering ASC NULLS FIRST, nconst) AS rn
        FROM clean_credits WHERE category = 'actress') WHERE rn = 1) ls ON ls.k = k.tconst
