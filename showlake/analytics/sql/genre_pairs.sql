WITH genres AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS shows FROM {{genres_per_show}} WHERE genre IS NOT NULL
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS show_count, a.shows AS shows_a, b.shows AS shows_b,
    count(*) * (SELECT count(DISTINCT show_id) FROM genres) / (a.shows * b.shows) AS lift
FROM genres a
JOIN genres b ON a.show_id = b.show_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.shows, b.shows
