"""Explicit schemas for the source JSON records and source tables.

Schemas are never inferred: inference requires an extra pass over the data, and types a struct as a string if it
happens to be null throughout a batch.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_WHOLE = LongType()
_FLAG = BooleanType()
_INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_RATING = _struct(average=DoubleType())
_CHANNEL = _struct(id=_WHOLE, name=_TEXT)
_NAME_STRUCT = _struct(name=_TEXT)
_PERSON = _struct(
    id=_WHOLE, name=_TEXT, gender=_TEXT, birthday=_TEXT, country=_NAME_STRUCT
)

# JSON record schema for each entity, using the source's original field names.
RECORD_SCHEMAS = {
    "shows": _struct(
        id=_WHOLE,
        name=_TEXT,
        language=_TEXT,
        type=_TEXT,
        status=_TEXT,
        premiered=_TEXT,
        runtime=_WHOLE,
        genres=ArrayType(_TEXT),
        rating=_RATING,
        network=_CHANNEL,
        webChannel=_CHANNEL,
        summary=_TEXT,
    ),
    "episodes": _struct(
        id=_WHOLE,
        url=_TEXT,
        name=_TEXT,
        season=_WHOLE,
        number=_WHOLE,
        airdate=_TEXT,
        runtime=_WHOLE,
        type=_TEXT,
        rating=_RATING,
        summary=_TEXT,
    ),
    "cast": _struct(person=_PERSON, character=_NAME_STRUCT, self=_FLAG, voice=_FLAG),
}
_CAST_V2_RECORD = _struct(
    person=StructType([*_PERSON, StructField("deathday", _TEXT)]),
    character=_NAME_STRUCT,
    self=_FLAG,
    billing_order=_WHOLE,
)

ENTITIES = tuple(RECORD_SCHEMAS)

# The entities that arrive as one file per show, with the show's id only in the file name.
PER_SHOW_ENTITIES = ("episodes", "cast")


def _raw_table_schema(record_schema: StructType, **key_fields: DataType) -> StructType:
    fields = {field.name.lower(): field.dataType for field in record_schema}
    return _struct(**key_fields, **fields, ingest_file_name=_TEXT, ingest_time=_INSTANT)


TABLE_SCHEMAS = {
    "raw_shows": _raw_table_schema(RECORD_SCHEMAS["shows"]),
    "raw_episodes": _raw_table_schema(RECORD_SCHEMAS["episodes"], show_id=_WHOLE),
    "raw_cast": _raw_table_schema(RECORD_SCHEMAS["cast"], show_id=_WHOLE),
    "raw_cast_v2": _raw_table_schema(_CAST_V2_RECORD, show_id=_WHOLE),
    "landing_files": _struct(file_path=_TEXT, landed_at=_INSTANT, body=_TEXT),
}
