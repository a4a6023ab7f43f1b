-- Episodes and seasons per parent series.
-- needs: clean_episodes
SELECT parentTconst, count(*) AS episodes, count(DISTINCT seasonNumber) AS seasons,
       max(seasonNumber) AS max_season,
       count(*) FILTER (WHERE seasonNumber IS NULL OR episodeNumber IS NULL) AS unnumbered
FROM clean_episodes GROUP BY parentTconst
