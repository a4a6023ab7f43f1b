-- Popular movies ranked by rating within each release year, ranks up to 10.
-- needs: movie_master
SELECT year, movie_id, title, rating, votes, rank FROM (
    SELECT TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS year, movie_id, title, rating, votes,
           CAST(rank() OVER (PARTITION BY TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) ORDER BY rating DESC) AS INTEGER) AS rank
    FROM movie_master WHERE votes > 10000
) WHERE rank <= 10
