-- The five smallest movie ids of the master.
-- needs: movie_master
SELECT * FROM movie_master ORDER BY movie_id LIMIT 5
