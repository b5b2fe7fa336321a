SELECT layer, table_name, count(content) AS row_count FROM {{landed_layer_rows}} GROUP BY ALL
