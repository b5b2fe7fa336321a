SELECT show_id, show_name, avg_runtime FROM {{avg_runtime_per_show}} WHERE runtime_rank <= 20
