-- One raw crew row per title id, the smallest winning.
SELECT tconst, directors, writers FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY directors ASC NULLS FIRST, writers ASC NULLS FIRST) AS rn FROM title_crew
) WHERE rn = 1
