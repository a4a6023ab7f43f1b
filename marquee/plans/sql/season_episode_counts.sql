-- Episodes per series and season.
-- needs: clean_episodes
SELECT parentTconst, seasonNumber, count(*) AS episodes,
       min(episodeNumber) AS first_episode, max(episodeNumber) AS last_episode
FROM clean_episodes GROUP BY parentTconst, seasonNumber
