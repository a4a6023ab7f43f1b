-- Raw episodes with season and episode text present.
SELECT * FROM title_episode WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
