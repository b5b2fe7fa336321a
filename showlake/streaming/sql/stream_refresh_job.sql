SELECT layer, table_name, count(content) AS row_count,
    coalesce(sum((content ->> 'runtime')::BIGINT), 0)::BIGINT AS runtime_sum,
    coalesce(sum(list_sum((content ->> ['season_rank', 'runtime_rank', 'cast_rank', 'genre_rank'])::BIGINT[])), 0)
        ::BIGINT AS rank_sum
FROM {{landed_layer_rows}}
GROUP BY ALL
