-- Movies with the largest gain in votes per load, ranks 1 to 10 with ties.
-- needs: delivered_ratings, clean_titles
SELECT loaded_at, tconst, primaryTitle AS title, votes_gained, CAST(place AS INTEGER) AS rank
FROM (
    SELECT g.*, t.primaryTitle, rank() OVER (PARTITION BY loaded_at ORDER BY votes_gained DESC) AS place
    FROM (SELECT *, CAST(numVotes AS BIGINT) - lag(numVotes) OVER (PARTITION BY tconst ORDER BY loaded_at) AS votes_gained FROM delivered_ratings) g
    JOIN clean_titles t ON t.tconst = g.tconst
    WHERE votes_gained > 0
) WHERE place <= 10
