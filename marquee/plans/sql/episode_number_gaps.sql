-- Seasons whose numbered episodes skip values.
-- needs: clean_episodes
SELECT * FROM (
    SELECT parentTconst, seasonNumber, min(episodeNumber) AS first_episode, max(episodeNumber) AS last_episode,
           count(DISTINCT episodeNumber) AS distinct_episodes,
           CAST(max(episodeNumber) AS BIGINT) - min(episodeNumber) + 1 - count(DISTINCT episodeNumber) AS missing_episodes
    FROM clean_episodes WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
    GROUP BY parentTconst, seasonNumber
) WHERE missing_episodes > 0
