SELECT id AS show_id, trim(name, ' ') AS show_name, coalesce(language, 'Unknown') AS language,
    type, status, premiered, runtime, genre, rating.average AS rating_average,
    network.id AS network_id, network.name AS network_name,
    webchannel.id AS webchannel_id, webchannel.name AS webchannel_name
FROM {{show_versions_by_genre}}
QUALIFY row_number() OVER (PARTITION BY id, genre ORDER BY ingest_time DESC) = 1
