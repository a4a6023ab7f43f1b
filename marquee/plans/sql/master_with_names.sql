-- Master person ids resolved to names.
-- needs: movie_master, clean_people
WITH items AS (
    SELECT movie_id, unnest(string_split(directors, ',')) AS id,
           unnest(range(1, len(string_split(directors, ',')) + 1)) AS pos
    FROM movie_master
), named AS (
    SELECT i.movie_id, string_agg(p.primaryName, ', ' ORDER BY i.pos) AS director_names
    FROM items i JOIN clean_people p ON p.nconst = i.id
    WHERE i.id <> ''
    GROUP BY i.movie_id
)
SELECT m.movie_id, m.title, pa.primaryName AS lead_actor_name, pb.primaryName AS lead_actress_name,
       coalesce(n.director_names, '') AS director_names
FROM movie_master m
LEFT JOIN clean_people pa ON pa.nconst = m.lead_actor
LEFT JOIN clean_people pb ON pb.nconst = m.lead_actress
LEFT JOIN named n ON n.movie_id = m.movie_id
