"""Models outperform naive baselines on held-out data, avoid data leakage, and handle edge cases."""

import random
import shutil
from collections import Counter, defaultdict
from itertools import combinations, islice

import numpy as np
import pytest

from showlake.models.casting import casting_recommendations
from showlake.models.episode_values import (
    episode_rating_model,
    episode_runtime_imputation,
)
from showlake.models.evaluation import get_score_table
from showlake.models.identity import person_identity_matching
from showlake.models.segments import show_segments
from showlake.models.summaries import genre_from_summary
from showlake.sources.delivered import table_path
from showlake.specifications import load_specification
from tests.support.catalogues import make_credit, make_episode, show, write_catalogue
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    sql_rows,
)

# Per model: the SQL spec for its examples, the valid label range, and SQL that alters held-out labels within it.
EPISODE_MODELS = {
    episode_runtime_imputation: (
        "runtime_examples",
        1,
        600,
        "if(id % 7 = 0 AND runtime BETWEEN 1 AND 600, 599, runtime) AS runtime",
    ),
    episode_rating_model: (
        "rating_examples",
        0,
        10,
        "if(id % 7 = 0 AND rating.average BETWEEN 0 AND 10, {'average': 0.5::DOUBLE}, rating) AS rating",
    ),
}


def assert_reported_scores(lakehouse, score, baseline):
    assert tuple(
        get_score_table(lakehouse).read().select("score", "baseline").first()
    ) == pytest.approx((score, baseline))


def test_runtime_mae_is_at_most_half_of_median_baseline(spark, small_data, house):
    predictions_pdf = episode_runtime_imputation(spark, small_data, house).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    predictions = test_pdf.predicted_runtime, train_pdf.runtime.median()
    mae, baseline_mae = (
        (test_pdf.runtime - y_pred).abs().mean() for y_pred in predictions
    )
    assert len(test_pdf) >= 500 and mae <= 0.5 * baseline_mae
    assert_reported_scores(house, mae, baseline_mae)


def test_rating_rmse_is_at_most_three_quarters_of_mean_baseline(
    spark, small_data, house
):
    predictions_pdf = episode_rating_model(spark, small_data, house).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    predictions = test_pdf.predicted_rating, train_pdf.rating_average.mean()
    rmse, baseline_rmse = (
        np.sqrt(((test_pdf.rating_average - y_pred) ** 2).mean())
        for y_pred in predictions
    )
    assert len(test_pdf) >= 500 and rmse <= 0.75 * baseline_rmse
    assert_reported_scores(house, rmse, baseline_rmse)


@pytest.mark.parametrize("model", EPISODE_MODELS)
def test_predictions_cover_all_episodes_without_label_leakage(
    spark, awkward_data, as_if_large, tmp_path, model
):
    spec_name, min_label, max_label, replace_expr = EPISODE_MODELS[model]
    shutil.copy(table_path(awkward_data, "raw_shows"), tmp_path)
    with connect(awkward_data) as connection:
        query = f"SELECT * REPLACE ({replace_expr}) FROM raw_episodes"
        connection.execute(
            f"COPY ({query}) TO '{table_path(str(tmp_path), 'raw_episodes')}'"
        )

    original_rows, altered_rows = (
        model(spark, data_dir).collect() for data_dir in (awkward_data, str(tmp_path))
    )
    assert_same_rows(
        [(row[0], row[-1]) for row in original_rows],
        [(row[0], row[-1]) for row in altered_rows],
    )
    assert all(min_label <= row[-1] <= max_label for row in original_rows)
    assert_same_rows(
        [row[:-1] for row in original_rows],
        sql_rows(awkward_data, load_specification(spec_name)),
    )


def test_genre_hit_rate_beats_most_frequent_baseline_by_50_percent(
    spark, medium_data, house
):
    examples = sql_rows(medium_data, load_specification("genre_examples"))
    labels = {show_id: genres for show_id, genres, _ in examples}
    rows = genre_from_summary(spark, medium_data, house).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(show_id, split) for show_id, _, split in examples]
    )

    train_genre_counts = Counter(
        genre for row in rows if row.split == "train" for genre in labels[row.show_id]
    )
    test_rows = [row for row in rows if row.split == "test"]
    hits = sum(row.predicted_genre in labels[row.show_id] for row in test_rows)
    baseline_hits = sum(
        train_genre_counts.most_common(1)[0][0] in labels[row.show_id]
        for row in test_rows
    )
    assert len(test_rows) >= 200 and hits >= 1.5 * baseline_hits
    assert {row.predicted_genre for row in rows} <= train_genre_counts.keys()
    assert_reported_scores(house, hits / len(test_rows), baseline_hits / len(test_rows))


def test_genre_prediction_uses_full_summary_and_only_training_labels(
    spark, as_if_large, tmp_path
):
    shows = [
        *(
            show(show_id, genres=["Romance"], summary="<p>a wedding</p>")
            for show_id in (1, 2)
        ),
        show(3, genres=["Adventure", None, "Adventure"], summary="storm at sea"),
        show(7, genres=["Held out"], summary="storm at sea"),
        show(8, summary="filler " * 20_000 + "<b>STORM</b> at sea"),
        show(9, genres=[], summary=" "),
        show(10, genres=[None]),
    ]
    predictions_df = genre_from_summary(
        spark, write_catalogue(tmp_path, raw_shows=shows)
    ).drop("split")
    assert dict(predictions_df.collect()) == dict.fromkeys(
        [1, 2, 9, 10], "Romance"
    ) | dict.fromkeys([3, 7, 8], "Adventure")


def test_segments_are_compact_and_non_empty(spark, small_data):
    segments_pdf = show_segments(spark, small_data).toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.episode_count),
            segments_pdf.avg_runtime,
            segments_pdf.avg_rating,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert len(features) >= 200 and set(segments_pdf.segment) == set(range(8))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).sum()


def test_segment_features_match_sql_specification(spark, awkward_data):
    assert_matches_sql(
        show_segments(spark, awkward_data).drop("segment"),
        awkward_data,
        load_specification("show_traits"),
    )


def test_shows_with_identical_features_share_a_segment(spark, tmp_path):
    episodes = [
        make_episode(show_id, show_id, runtime=30, rating={"average": 7.1})
        for show_id in range(3)
    ]
    segments_df = show_segments(spark, write_catalogue(tmp_path, raw_episodes=episodes))
    assert [row.segment for row in segments_df.collect()] == [0, 0, 0]


def validate_and_score_recommendations(spark, data_dir, lakehouse):
    """Validate the recommendations and return the counts of held-out credits, model hits and baseline hits."""
    credits = set(sql_rows(data_dir, load_specification("distinct_credits")))
    held_out = {pair for pair in credits if sum(pair) % 7 == 0}
    train_casts = defaultdict(set)
    recommendations = defaultdict(dict)
    for show_id, person_id in credits - held_out:
        train_casts[show_id].add(person_id)
    credit_counts = Counter(person_id for _, person_id in credits - held_out)
    for show_id, rank, person_id in casting_recommendations(
        spark, data_dir, lakehouse
    ).collect():
        assert (
            person_id in credit_counts
            and person_id not in train_casts.get(show_id)
            and person_id not in recommendations[show_id]
        )
        recommendations[show_id][person_id] = rank
    for show_id, cast in train_casts.items():
        assert sorted(recommendations[show_id].values()) == list(
            range(1, min(10, len(credit_counts) - len(cast)) + 1)
        )

    by_popularity = sorted(
        credit_counts, key=lambda person_id: (-credit_counts[person_id], person_id)
    )
    baseline = {
        show_id: set(
            islice(
                (person_id for person_id in by_popularity if person_id not in cast), 10
            )
        )
        for show_id, cast in train_casts.items()
    }
    return len(held_out), *(
        sum(person_id in top_k.get(show_id, ()) for show_id, person_id in held_out)
        for top_k in (recommendations, baseline)
    )


def test_recommendation_recall_is_at_least_twice_popularity_baseline(
    spark, medium_data, house
):
    held_out_count, hits, baseline_hits = validate_and_score_recommendations(
        spark, medium_data, house
    )
    assert held_out_count >= 1_000 and hits >= 2 * baseline_hits
    assert_reported_scores(house, hits, baseline_hits)


def test_recommends_all_candidates_when_few_are_available(
    spark, house, as_if_large, tmp_path
):
    cast = [
        make_credit(show_id, person_id)
        for show_id, cast_size in ((1, 16), (2, 9), (-3, 2), (None, 30))
        for person_id in range(cast_size)
    ]
    validate_and_score_recommendations(
        spark,
        write_catalogue(
            tmp_path, raw_cast=[*cast, *cast, make_credit(7, 7), make_credit(4, None)]
        ),
        house,
    )


@pytest.mark.parametrize("plan", ["house", "as_if_large"])
def test_identity_matching_requires_evidence_and_no_birthday_conflict(
    spark, request, tmp_path, plan
):
    # These person records are synthetic.
    request.getfixturevalue(plan)
    demographics = {"gender": "Female", "country": {"name": "Zuvan"}}
    cast = [
        make_credit(1, 1, name="Ana Vel", birthday="1980-05-05"),
        make_credit(2, 2, name=" ana  VEL", birthday="1980-05-05"),
        make_credit(3, 4, name="Ana Vel", birthday="1991-01-01"),
        make_credit(2, 5, name="Ana Vel", birthday=""),
        *(make_credit(show_id, 6, name="Ana Vel") for show_id in (1, 3)),
        make_credit(9, 7, name="Ana Vel"),
        make_credit(1, 8, name="Bo Vel", birthday="1980-05-05"),
        *(
            make_credit(person_id, person_id, name="Ysolde Quarn", **demographics)
            for person_id in (10, 11)
        ),
        *(make_credit(1, person_id) for person_id in (12, 13, None)),
        make_credit(14, 14, name="YSOLDE QUARN"),
        *(
            make_credit(person_id, person_id, name="WREN OXL", gender=gender)
            for person_id, gender in enumerate(["Male", "Female", None], 15)
        ),
        *(
            make_credit(50, person_id, name=f"Given{person_id} Family{person_id}")
            for person_id in range(100, 400)
        ),
    ]
    cast_v2 = [make_credit(4, 3, 200, name="Ana Vel-Orin", birthday="1980-05-05")]
    rows = person_identity_matching(
        spark, write_catalogue(tmp_path, raw_cast=cast, raw_cast_v2=cast_v2)
    ).collect()
    assert sorted(row.person_id for row in rows) == [
        *range(1, 9),
        *range(10, 18),
        *range(100, 400),
    ]
    links = {
        row.person_id: row.identity_id
        for row in rows
        if row.person_id != row.identity_id
    }
    assert links == {2: 1, 3: 1, 5: 1, 11: 10, 14: 10}
    assert {
        (row.id_count, row.show_count, row.cast_rank)
        for row in rows
        if row.identity_id == 1
    } == {(4, 3, 1)}


def test_identity_matching_links_injected_duplicates_without_false_positives(
    spark, tmp_path
):
    # These person records are synthetic.
    rng = random.Random(11)
    cast = []
    true_identities = {}

    def add_person(
        entity_id, show_id, name, birthday, gender="Female", country="Zuvan"
    ):
        true_identities[person_id := len(true_identities)] = entity_id
        cast.append(
            make_credit(
                show_id,
                person_id,
                name=name,
                birthday=birthday,
                gender=gender,
                country={"name": country},
            )
        )

    for entity_id in range(600):
        name, birthday = (
            f"Given{entity_id % 150} Family{entity_id}",
            f"19{entity_id % 60 + 30}-0{entity_id % 9 + 1}-1{entity_id % 7}",
        )
        add_person(entity_id, entity_id, name, birthday)
        if entity_id < 120:
            name_variant = rng.choice(
                [
                    f"{name}-Other{entity_id}",
                    name.replace(" ", f" Other{entity_id}-"),
                    f" {name.upper()}",
                ]
            )
            add_person(
                entity_id,
                *rng.choice(
                    [
                        (entity_id, name_variant, None),
                        (entity_id + 1_000, name_variant, birthday),
                    ]
                ),
            )
        elif entity_id < 130:
            add_person(
                entity_id,
                entity_id + 1_000,
                f"Given{entity_id % 150} Other{entity_id}",
                birthday,
            )
        elif entity_id < 190:
            add_person(
                -entity_id,
                entity_id,
                name,
                birthday,
                **rng.choice([{"gender": "Male"}, {"country": "Veldmark"}]),
            )
    for namesake_id in range(2_000, 2_060):
        add_person(
            namesake_id, namesake_id, "Bo Common", f"1980-05-1{namesake_id % 10}"
        )
    add_person(2_000, 2_000, "Bo Common", "1980-05-10")

    data_dir = write_catalogue(tmp_path, raw_cast=cast)
    predicted_identities = dict(
        person_identity_matching(spark, data_dir)
        .select("person_id", "identity_id")
        .collect()
    )
    true_pairs, predicted_pairs = (
        {
            (a, b)
            for a, b in combinations(true_identities, 2)
            if identities[a] == identities[b]
        }
        for identities in (true_identities, predicted_identities)
    )
    assert (
        predicted_pairs <= true_pairs
        and len(predicted_pairs) >= 0.9 * len(true_pairs)
        and max(true_pairs) in predicted_pairs
    )


@pytest.mark.parametrize("third", range(3))
def test_namesakes_are_disambiguated_with_a_third_of_birthdays_masked(
    spark, medium_data, tmp_path, third
):
    mask_expr = f"struct_update(person, birthday := if(person.id % 3 = {third}, NULL, person.birthday)) AS person"
    with connect(medium_data) as connection:
        for table in ("raw_cast", "raw_cast_v2"):
            target_path = table_path(str(tmp_path), table)
            connection.execute(
                f"COPY (SELECT * REPLACE ({mask_expr}) FROM {table}) TO '{target_path}'"
            )
    namesakes = sql_rows(medium_data, load_specification("dated_namesakes"))
    masked_pairs = [
        (a, b, is_match) for a, b, is_match in namesakes if third in (a % 3, b % 3)
    ]
    predicted_identities = dict(
        person_identity_matching(spark, str(tmp_path))
        .select("person_id", "identity_id")
        .collect()
    )
    linked_labels = [
        is_match
        for a, b, is_match in masked_pairs
        if predicted_identities[a] == predicted_identities[b]
    ]
    assert sum(linked_labels) >= 0.9 * len(linked_labels)
    assert (
        sum(linked_labels) >= 0.9 * sum(is_match for *_, is_match in masked_pairs) >= 30
    )
