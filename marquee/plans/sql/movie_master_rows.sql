-- The whole movie master.
-- needs: movie_master
SELECT * FROM movie_master
