-- Cleaned people named by no cleaned credit and no crew list.
-- needs: clean_people, clean_credits, clean_crew
SELECT p.nconst, p.primaryName FROM clean_people p
WHERE p.nconst NOT IN (SELECT nconst FROM clean_credits)
  AND p.nconst NOT IN (SELECT unnest(list_concat(directors, writers)) FROM clean_crew)
