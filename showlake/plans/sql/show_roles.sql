SELECT DISTINCT show_id, person_name AS cast_name, character_name FROM {{silver_cast}}
