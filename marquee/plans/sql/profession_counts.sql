-- People per listed profession.
-- needs: clean_people
SELECT profession, count(*) AS people FROM (SELECT unnest(list_distinct(primaryProfession)) AS profession FROM clean_people)
GROUP BY profession
