SELECT DISTINCT id AS show_id, genre FROM {{show_versions_by_genre}}
