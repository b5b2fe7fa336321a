"""Tests comparing the graph jobs with brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from showlake.graph.centrality import cast_pagerank
from showlake.graph.communities import show_communities
from showlake.graph.connectivity import cast_components, cast_separation
from showlake.graph.overlap import (
    find_costar_candidates,
    costar_pairs,
    find_similar_shows,
    find_similar_show_candidates,
)
from showlake.plans.cleaning import distinct_credits
from showlake.sources.delivered import read_table
from tests.support.catalogues import MAX_BIGINT, make_credit, write_catalogue
from tests.support.compare import assert_same_rows


def make_credit_graph():
    """Build the (show, person) edges of a bipartite graph in which show and person IDs overlap.

    The graph has a random core with a high-degree person and show, an attached chain and two disconnected
    components, one of which is a single edge.
    """
    rng = random.Random(11)
    core = {(rng.randint(-3, 25), rng.randint(-3, 30)) for _ in range(120)}
    hub_person_edges = {(key, 1) for key in range(0, 25, 2)}
    hub_show_edges = {(2, person) for person in range(10, 50)}
    chain = {(100 + step, 49 + step + offset) for step in range(5) for offset in (0, 1)}
    isolated_component = {
        (key, person)
        for key in (200, 201, 202)
        for person in range(300, 304 + key % 2 * 3)
    }
    return (
        core
        | hub_person_edges
        | hub_show_edges
        | chain
        | isolated_component
        | {(MAX_BIGINT, MAX_BIGINT)}
    )


CASTS = defaultdict(set)
SHOWS_OF = defaultdict(set)
for _show, _person in make_credit_graph():
    CASTS[_show].add(_person)
    SHOWS_OF[_person].add(_show)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = [make_credit(*pair) for pair in make_credit_graph()]
    dirty_rows = [
        *rows[:20],
        make_credit(None, 1),
        make_credit(2, None),
        {**make_credit(900, None), "person": None},
    ]
    return write_catalogue(
        tmp_path_factory.mktemp("credits"), raw_cast=rows + dirty_rows
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_large")


def compute_distances_from(source):
    distances, queue = {source: 0}, [source]
    for person in queue:
        for neighbour in (
            set().union(*(CASTS[key] for key in SHOWS_OF[person])) - distances.keys()
        ):
            distances[neighbour] = distances[person] + 1
            queue.append(neighbour)
    return distances


def test_connected_components(spark, data, either_plan):
    def summarize(people):
        return (
            min(people),
            len(people),
            len(set().union(*(SHOWS_OF[person] for person in people))),
        )

    assert_same_rows(
        cast_components(spark, data),
        [(person, *summarize(compute_distances_from(person))) for person in SHOWS_OF],
    )


def test_degrees_of_separation(spark, data, either_plan):
    source = min(SHOWS_OF, key=lambda person: (-len(SHOWS_OF[person]), person))
    distances = compute_distances_from(source)
    assert_same_rows(
        cast_separation(spark, data),
        [(person, source, distances.get(person)) for person in SHOWS_OF],
    )


def test_pagerank(spark, data, either_plan):
    links = {
        ("show", key): [("person", person) for person in cast]
        for key, cast in CASTS.items()
    }
    links |= {
        ("person", person): [("show", key) for key in keys]
        for person, keys in SHOWS_OF.items()
    }
    scores = dict.fromkeys(links, 1 / len(links))
    for _ in range(20):
        contribs = {node: score / len(links[node]) for node, score in scores.items()}
        scores = {
            node: 0.15 / len(links) + 0.85 * sum(map(contribs.get, neighbours))
            for node, neighbours in links.items()
        }
    assert_same_rows(
        cast_pagerank(spark, data),
        [(*node, len(links[node]), score) for node, score in scores.items()],
    )


def test_label_propagation_communities(spark, data, either_plan):
    def get_mode(votes):
        return min(Counter(votes).items(), key=lambda item: (-item[1], item[0]))[0]

    labels = {key: key for key in CASTS}
    for _ in range(10):
        person_labels = {
            person: get_mode(map(labels.get, keys))
            for person, keys in SHOWS_OF.items()
            if len(keys) > 1
        }
        labels = {
            key: get_mode(
                [person_labels[p] for p in cast if p in person_labels] or [key]
            )
            for key, cast in CASTS.items()
        }
    sizes = Counter(labels.values())
    assert_same_rows(
        show_communities(spark, data),
        [(key, label, sizes[label]) for key, label in labels.items()],
    )


def test_costar_pairs(spark, data):
    overlaps = [
        (a, b, len(SHOWS_OF[a] & SHOWS_OF[b]))
        for a, b in combinations(sorted(SHOWS_OF), 2)
    ]
    assert_same_rows(
        costar_pairs(spark, data).drop("pair_rank"),
        [pair for pair in overlaps if pair[2] > 1],
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 3), Fraction(1)], ids=str
)
def test_finds_all_show_pairs_meeting_jaccard_threshold(spark, data, threshold):
    keys = sorted(key for key, cast in CASTS.items() if len(cast) >= 3)
    overlaps = [
        (a, b, len(CASTS[a] & CASTS[b]), len(CASTS[a] | CASTS[b]))
        for a, b in combinations(keys, 2)
    ]
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if Fraction(shared, union) >= threshold
    ]
    assert expected
    assert_same_rows(
        find_similar_shows(
            distinct_credits(read_table(spark, data, "raw_cast")), threshold
        ),
        expected,
    )


def test_high_degree_nodes_do_not_generate_quadratic_candidate_pairs(spark):
    small_casts = [(key, person) for key in range(1, 400) for person in (0, key, -key)]
    large_cast = [(0, person) for person in range(1, 400)]
    credits = spark.createDataFrame(
        small_casts + large_cast, "show_id bigint, person_id bigint"
    )
    assert find_costar_candidates(credits).count() < 400
    assert find_similar_show_candidates(credits, Fraction(1, 2), 3).count() < 400
