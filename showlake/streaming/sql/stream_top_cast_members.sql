SELECT * FROM {{top_cast_members}}
