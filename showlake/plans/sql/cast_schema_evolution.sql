SELECT *, concat_ws('_', person_id, person_name) AS person_uid FROM {{silver_cast}}
