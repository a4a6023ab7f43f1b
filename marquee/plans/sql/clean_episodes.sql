-- Cleaned episodes: one row per tconst, typed season and episode.
SELECT tconst, parentTconst, TRY_CAST(NULLIF(regexp_extract(seasonNumber, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS seasonNumber, TRY_CAST(NULLIF(regexp_extract(episodeNumber, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS episodeNumber
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY parentTconst ASC NULLS FIRST, seasonNumber ASC NULLS FIRST, episodeNumber ASC NULLS FIRST) AS rn
    FROM title_episode
    WHERE (tconst IS NOT NULL AND tconst <> '') AND (parentTconst IS NOT NULL AND parentTconst <> '') AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
) WHERE rn = 1
