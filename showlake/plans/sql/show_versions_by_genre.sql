SELECT *, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS genre FROM raw_shows
