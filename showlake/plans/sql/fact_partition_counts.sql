SELECT airdate_year, count(*) AS row_count FROM {{fact_show_data}} GROUP BY airdate_year
