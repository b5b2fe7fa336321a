WITH fields AS (
    SELECT count(*) AS row_count, unnest([
        ('show_id', 'bigint', 'both', count(show_id)),
        ('person.id', 'bigint', 'both', count(person.id)),
        ('person.name', 'string', 'both', count(person.name)),
        ('person.gender', 'string', 'both', count(person.gender)),
        ('person.birthday', 'string', 'both', count(person.birthday)),
        ('person.country.name', 'string', 'both', count(person.country.name)),
        ('person.deathday', 'string', 'incoming', count(person.deathday)),
        ('character.name', 'string', 'both', count("character".name)),
        ('self', 'boolean', 'both', count(self)),
        ('voice', 'boolean', 'stored', 0),
        ('billing_order', 'bigint', 'incoming', count(billing_order)),
        ('ingest_file_name', 'string', 'both', count(ingest_file_name)),
        ('ingest_time', 'timestamp', 'both', count(ingest_time))
    ]) AS field
    FROM raw_cast_v2
)
SELECT mode, field[1] AS field_path, field[2] AS data_type, field[3] AS origin, row_count, field[4] AS filled_count
FROM (SELECT *, unnest(['merge', 'replace']) AS mode FROM fields)
WHERE mode = 'merge' OR field[3] <> 'stored'
