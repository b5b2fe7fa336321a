"""Builders for small test catalogues. All shows, people and file bodies, including corrupted ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from showlake.sources.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
MAX_BIGINT = 2**63 - 1


def day(offset: float) -> datetime:
    return BASE_TIME + timedelta(days=offset)


def show(show_id: int, on: float = 0, **fields) -> dict:
    return {
        "id": show_id,
        "ingest_file_name": "raw/shows/shows_0.json",
        "ingest_time": day(on),
        **fields,
    }


def make_episode(episode_id: int, show_id: int | None, on: float = 0, **fields) -> dict:
    source = f"raw/episodes/show_{show_id}_episodes.json"
    return {
        "id": episode_id,
        "show_id": show_id,
        "ingest_file_name": source,
        "ingest_time": day(on),
        **fields,
    }


def make_credit(
    show_id: int | None,
    person_id: int | None,
    on: float = 0,
    role: str | None = None,
    **person,
) -> dict:
    return {
        "show_id": show_id,
        "person": {"id": person_id, **person},
        "character": {"name": role},
        "ingest_file_name": f"raw/cast/show_{show_id}_cast.json",
        "ingest_time": day(on),
    }


def make_landing_file(path: str, body: str | list, on: float = 0) -> dict:
    return {
        "file_path": path,
        "landed_at": day(on),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def write_catalogue(data_dir: Path, **tables: list[dict]) -> str:
    """Write the five source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_catalogue(seed: int = 7) -> dict[str, list[dict]]:
    """Build a catalogue with many nulls, ties, duplicates, changed foreign keys and invalid values.

    The data is skewed towards one show and one person.
    """
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_show_id():
        return pick(1, 1, 1, None, MAX_BIGINT, *(rng.randint(-2, 40) for _ in range(5)))

    def sample_ingest_days() -> list[float]:
        # These offsets fall on or near hour, month and batch boundaries.
        return rng.sample(
            [0, 0.01, 0.02, 0.25, 30.99, 31, 150.99, 151, 160, 179.99, 180, 180.5],
            rng.randint(1, 4),
        )

    def make_channel():
        return pick(
            None,
            {"id": pick(None, 1, 2, 3), "name": pick(None, "North", "north", "Süd")},
        )

    def make_rating():
        averages = (None, 0.0, -0.0, 7.5, 7.5, 7.51, 8.0, 10.0, 85.0, -1.0)
        return pick(None, *({"average": pick(*averages)} for _ in range(4)))

    def make_show_fields() -> dict:
        genre_variants = (
            "Drama",
            "Drama",
            "drama",
            "Drama ",
            "Comedy",
            "Ｚ",
            "𝒵",
            "",
            None,
        )
        genres = [pick(*genre_variants) for _ in range(rng.randint(0, 4))]
        return {
            "name": pick(None, "", " Tide ", "Tide", "\tTide ", 'The "Lost" 灯台'),
            "language": pick(None, "", "Unknown", "Kiremi", "kiremi"),
            "type": pick(None, "Scripted", "Reality"),
            "status": pick(None, "Running", "Running", "Ended"),
            "premiered": pick(None, "", "2020-01-01"),
            "runtime": pick(None, 0, 30, 60),
            "genres": pick(None, genres, genres, genres),
            "rating": make_rating(),
            "network": make_channel(),
            "webchannel": make_channel(),
            "summary": pick(None, "", "<p>storm at sea</p>", "<p>a <b>wedding</b></p>"),
        }

    def make_episode_fields() -> dict:
        valid = [
            "2020-02-29",
            "2020-03-01",
            "2021-12-31",
            "2021-12-31",
            "1500-06-01",
            "9999-12-31",
        ]
        invalid = [
            None,
            "",
            " ",
            "TBA",
            "2021-02-29",
            "2020-1-5",
            "2020-01-05\n",
            "2020-01-05T10:00",
            "0000-01-01",
        ]
        return {
            "url": pick(None, "https://catalogue.example/1"),
            "name": pick(None, "", "  ", "TBA", "TBA", "Épisode 😀"),
            "season": pick(None, -1, 0, 1, 1, 2, 2020),
            "number": pick(None, 0, 1, 2, 3, 5, 65_535, 65_536, 70_000, MAX_BIGINT),
            "airdate": pick(*valid, *valid, *invalid),
            "runtime": pick(None, -1, -45, 0, 25, 30, 30, 1440),
            "type": pick(None, "", "regular", "Regular", "special"),
            "rating": make_rating(),
            "summary": pick(None, "", " ", "<p>text</p>"),
        }

    def make_episode_fields_with_show_id() -> dict:
        return {"show_id": random_show_id(), **make_episode_fields()}

    def make_credit_fields() -> dict:
        person = {
            "id": pick(
                None, 1, 1, MAX_BIGINT, *(rng.randint(-3, 60) for _ in range(8))
            ),
            "name": pick(
                None, "", "Ana Vel", " ana  VEL ", "Ána Vel", "ÁNA VEL", "5_Bo", "Bo"
            ),
            "gender": pick(None, "Female", "Male", "Unknown"),
            "birthday": pick(None, "", "1980-05-05", "1991-01-01"),
            "country": pick(
                None, {"name": None}, {"name": "Veldmark"}, {"name": "Zuvan"}
            ),
        }
        return {
            "person": pick(None, *[person] * 12),
            "character": pick(
                None, {"name": None}, {"name": "Host"}, {"name": "Judge"}
            ),
            "self": pick(None, True, False),
            "voice": pick(None, True, False),
        }

    def make_versions(make_row, make_fields) -> list[dict]:
        rows, current = [], make_fields()
        for on in sample_ingest_days():
            current = {
                name: pick(value, *[current[name]] * 3)
                for name, value in make_fields().items()
            }
            rows += [make_row(on, current)] * pick(1, 1, 1, 3)
        return rows

    shows, episodes = [], []
    for key in [*range(-1, 35), MAX_BIGINT]:
        shows += make_versions(
            lambda on, fields: show(key, on, **fields), make_show_fields
        )
    for key in [*range(-3, 250), MAX_BIGINT - 1, MAX_BIGINT]:
        episodes += make_versions(
            lambda on, fields: make_episode(key, on=on, **fields),
            make_episode_fields_with_show_id,
        )
    episodes += [
        make_episode(300, 2, on, rating={"average": float("nan")}) for on in (1, 2)
    ]
    episodes += [
        make_episode(301, 2, 1, airdate="1999-01-01"),
        make_episode(301, 2, 180.2, airdate="2001-01-01"),
    ]
    episodes += [make_episode(key, 3, name="Twin", season=1) for key in (302, 303)]

    def make_credits(count: int) -> list[dict]:
        rows = [
            {
                **make_credit(random_show_id(), None, sample_ingest_days()[0]),
                **make_credit_fields(),
            }
            for _ in range(count)
        ]
        return rows + rows[:10]

    cast_v2 = [{**row, "billing_order": pick(None, 1, 2)} for row in make_credits(30)]
    cast_v2.append(make_credit(1, 2, name="Bo", deathday="2024-01-01"))
    similar_casts = [
        make_credit(key, person)
        for key in (50, 51, 52)
        for person in range(100, 103 + 3 * (key == 52))
    ]

    def make_landing_show(key) -> dict:
        fields = make_show_fields()
        return {"id": key, "webChannel": fields.pop("webchannel"), **fields}

    def make_landing_episode() -> dict:
        return {
            "id": pick(None, "7", *range(-3, 30)),
            **make_episode_fields(),
            **pick({}, {}, {"runtime": 1.5, "x": {}}),
        }

    pages = [[make_landing_show(random_show_id()) for _ in range(12)] for _ in range(3)]
    files = [
        make_landing_file(f"raw/shows/shows_{number}.json", page, number % 2)
        for number, page in enumerate(pages)
    ]
    record_factories = {"episodes": make_landing_episode, "cast": make_credit_fields}
    for entity, make_record in record_factories.items():
        names = [
            f"show_{key}_{entity}{suffix}"
            for key in rng.sample(range(12), 8)
            for suffix in ("", "_retry")
        ]
        for name in [
            *names,
            "backfill",
            f"show_{2**63}_{entity}",
            f"show_001_{entity}",
        ]:
            valid_bodies = ([make_record() for _ in range(6)] for _ in range(9))
            body = pick("", "[]", '[{"id": 1', '{"status": 429}', "[1]", *valid_bodies)
            files.append(
                make_landing_file(
                    f"raw/{entity}/{name}.json", body, pick(0, 1, 2, 2.001, 5) / 24
                )
            )
    files.append(make_landing_file("raw/logs/show_1_cast.txt", "[{}]"))

    tables = {
        "raw_shows": shows,
        "raw_episodes": episodes,
        "raw_cast": make_credits(220) + similar_casts,
        "raw_cast_v2": cast_v2,
        "landing_files": files,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
