"""Record linkage: find the person ids that refer to the same individual.

Two ids are match candidates if any of their spellings share the given name and one surname part, ignoring case
and spacing. This tolerates the most common name change, a second surname added with a hyphen. Candidates are linked

* if they have the same birthday and, for common names, also share a show or a show cluster; or
* if one has no birthday, they share another match key, and that id's strongest matches point to at most one
  birthday. The strongest key is a show, then a cluster of related shows, then gender and country if the name is rare.

Duplicate ids mostly arise when a known name is retyped with irregular case or spacing, so such names need less evidence.

An identity never has conflicting birthdays, genders or countries. Ids in a block are linked to its minimum id
rather than pairwise, which keeps the number of links linear in the number of ids however common a name is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from showlake.functions.dates import parse_iso_date
from showlake.graph.communities import find_show_clusters
from showlake.incremental.dimensions import (
    PERSON_ATTRIBUTES,
    identified_credits,
    get_person_versions,
)
from showlake.operators.components import connected_components, relabel
from showlake.operators.dedupe import get_latest_per_key
from showlake.operators.skew import skew_join
from showlake.operators.versions import latest_known
from showlake.plans.gold import rank_cast
from showlake.scratch import materialize
from showlake.sources.delivered import read_tables
from showlake.tables.lakehouse import Lakehouse

# A name is rare if fewer than this many people in the catalogue are expected to have it by chance.
RARE_NAME_THRESHOLD = 0.05
RARE_RETYPED_NAME_THRESHOLD = 0.5

# Above this many ids per name, the probability of a coincidental birthday match exceeds 1%.
COMMON_NAME_ID_THRESHOLD = 20

# Enough iterations for a cluster to cover the shows that share a pool of cast members.
CLUSTER_ITERATIONS = 4

# Leading, trailing or repeated spaces, or four consecutive uppercase letters.
_RETYPED_NAME_PATTERN = r"^ | $|  |\p{Lu}{4}"

_DEMOGRAPHIC_COLUMNS = ("gender", "country")


def build_person_profiles(person_versions: DataFrame) -> DataFrame:
    """Return the latest known name, gender, valid birthday and country for each person id."""
    parsed = person_versions.withColumn("birthday", parse_iso_date("birthday"))
    return parsed.groupBy("person_id").agg(*map(latest_known, PERSON_ATTRIBUTES))


def extract_name_parts(person_versions: DataFrame) -> DataFrame:
    """Return each id's distinct ``given`` name and ``surname`` part pairs, and whether any spelling looks ``retyped``.

    A one-word name has an empty surname.
    """
    normalized_name = lower(regexp_replace("person_name", r"[\p{M}'’]", ""))
    words = col("words")
    word_count = size("words")
    surnames = when(word_count > 1, F.slice(words, 2, word_count)).when(
        word_count == 1, array(lit(""))
    )
    return (
        person_versions.withColumn(
            "words", regexp_extract_all(normalized_name, lit(r"[\p{L}\p{N}]+"), 0)
        )
        .withColumn("surname", explode_outer(surnames))
        .dropna(subset="surname")
        .groupBy("person_id", get(words, 0).alias("given"), "surname")
        .agg(bool_or(col("person_name").rlike(_RETYPED_NAME_PATTERN)).alias("retyped"))
    )


def filter_rare_names(
    candidates: DataFrame, names: DataFrame, person_count: int
) -> DataFrame:
    """Keep ``candidates`` whose given name and surname would rarely co-occur by chance, given their counts in ``names``."""
    with_counts = candidates
    for part in ("given", "surname"):
        part_counts = materialize(
            names.groupBy(part).agg(count("*").alias(f"{part}_bearers"))
        )
        with_counts = skew_join(with_counts, part_counts, [part], sized_by=candidates)
    expected_count = (
        col("given_bearers") / max(person_count, 1) * col("surname_bearers")
    )
    threshold = when(col("retyped"), RARE_RETYPED_NAME_THRESHOLD).otherwise(
        RARE_NAME_THRESHOLD
    )
    return with_counts.filter(expected_count < threshold).select(*candidates.columns)


def with_show_match_keys(names: DataFrame, credits: DataFrame) -> DataFrame:
    """Expand each id's names with one match key (``clue``) for each of its shows and show clusters."""
    name_credits = skew_join(credits, names.drop("gender", "country"), ["person_id"])
    with_clusters = skew_join(
        materialize(name_credits),
        find_show_clusters(credits, CLUSTER_ITERATIONS),
        ["show_id"],
    )
    keys_by_strength = create_map(
        lit(3), to_json(struct("show_id")), lit(2), to_json(struct("family"))
    )
    return (
        with_clusters.select("*", explode(keys_by_strength).alias("strength", "clue"))
        .drop("show_id", "family")
        .distinct()
    )


def with_demographic_match_key(names: DataFrame) -> DataFrame:
    """Combine gender and country into a null-safe match key (``clue``).

    For a retyped name, a missing value is imputed from the other ids with that name, provided they agree.
    """
    with_key = _impute_demographic_key(
        names, names.filter("retyped"), ["given", "surname"]
    )
    return with_key.select(
        *names.drop(*_DEMOGRAPHIC_COLUMNS).columns, lit(1).alias("strength"), "clue"
    )


def _impute_demographic_key(
    people: DataFrame, reference_df: DataFrame, blocking_keys: list[str]
) -> DataFrame:
    """Add gender and country as ``clue``, imputing nulls where the block's rows in ``reference_df`` agree on a value."""
    consensus_exprs = (
        when(F.min(column) == F.max(column), F.min(column)).alias(f"usual_{column}")
        for column in _DEMOGRAPHIC_COLUMNS
    )
    imputed_cols = (
        coalesce(column, f"usual_{column}").alias(column)
        for column in _DEMOGRAPHIC_COLUMNS
    )
    with_consensus = skew_join(
        people,
        reference_df.groupBy(*blocking_keys).agg(*consensus_exprs),
        blocking_keys,
        "left",
    )
    return with_consensus.select(
        *people.columns, to_json(struct(*imputed_cols)).alias("clue")
    )


def _link_to_min_id(members: DataFrame, blocking_keys: list[str]) -> DataFrame:
    """Add the minimum person id of each row's block as ``other_id``."""
    return skew_join(
        members,
        members.groupBy(*blocking_keys).agg(F.min("person_id").alias("other_id")),
        blocking_keys,
    )


def link_by_birthday(candidates: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Link candidates with the same name and birthday. For common names, also require a shared show or show cluster."""
    blocking_keys = ["given", "surname", "birthday"]
    is_common = col("ids") > COMMON_NAME_ID_THRESHOLD
    birthday_links = _link_to_min_id(
        candidates.dropna(subset="birthday").filter(~is_common), blocking_keys
    )
    show_match_keys = match_keys.dropna(subset="birthday").filter(
        is_common & (col("strength") > 1)
    )
    common_name_links = _link_to_min_id(show_match_keys, [*blocking_keys, "clue"])
    return birthday_links.select("person_id", "other_id").union(
        common_name_links.select("person_id", "other_id")
    )


def link_without_birthday(match_keys: DataFrame) -> DataFrame:
    """Link ids that have no birthday, given rows of ``person_id``, ``birthday``, name parts and a match key (``clue``).

    Among matches to ids with a birthday, only those with the highest ``strength`` are used.
    """
    blocking_keys = ["given", "surname", "clue"]
    birthday_ranges = (
        match_keys.dropna(subset="birthday")
        .groupBy(*blocking_keys)
        .agg(
            F.min("birthday").alias("earliest"),
            F.max("birthday").alias("latest"),
            F.min("person_id").alias("other_id"),
        )
    )
    missing_birthday = match_keys.filter(isnull("birthday"))
    matches = (
        skew_join(missing_birthday, birthday_ranges, blocking_keys)
        .groupBy("person_id", "strength")
        .agg(
            F.min("other_id").alias("other_id"),
            (F.min("earliest") == F.max("latest")).alias("unambiguous"),
        )
    )
    matches = materialize(
        get_latest_per_key(matches, ["person_id"], ["strength"]).drop("strength")
    )
    # Only ids that match no id with a birthday may link to each other; otherwise they could merge conflicting birthdays.
    unmatched_links = _link_to_min_id(
        materialize(missing_birthday.join(matches, "person_id", "anti")), blocking_keys
    )
    return (
        matches.filter("unambiguous")
        .drop("unambiguous")
        .union(unmatched_links.select("person_id", "other_id"))
    )


def resolve_identities(cast: DataFrame) -> DataFrame:
    """Map each person id from ``identified_credits`` to its latest name and ``identity_id``, the person's minimum id."""
    person_versions = materialize(get_person_versions(cast))
    profiles = materialize(build_person_profiles(person_versions))
    names = materialize(extract_name_parts(person_versions))
    # Most names belong to a single id, so the remaining steps process only a small subset of people.
    name_counts = names.groupBy("given", "surname").agg(
        count("*").alias("ids"), bool_or("retyped").alias("retyped")
    )
    shared_names = materialize(name_counts.filter(col("ids") > 1))
    candidates = skew_join(names.drop("retyped"), shared_names, ["given", "surname"])
    candidates = materialize(
        skew_join(
            candidates, profiles.drop("person_name"), ["person_id"], sized_by=names
        )
    )

    credits = materialize(cast.select("show_id", "person_id").dropna().distinct())
    demographic_keys = with_demographic_match_key(
        materialize(filter_rare_names(candidates, names, profiles.count()))
    )
    match_keys = materialize(
        with_show_match_keys(candidates, credits).unionByName(demographic_keys)
    )

    components = connected_components(
        link_by_birthday(candidates, match_keys).union(
            link_without_birthday(match_keys)
        )
    )
    members = materialize(
        components.toDF("person_id", "group").join(
            profiles.select("person_id", *_DEMOGRAPHIC_COLUMNS), "person_id"
        )
    )
    # Split components with conflicting genders or countries, regardless of how their ids were linked.
    keyed_members = materialize(_impute_demographic_key(members, members, ["group"]))
    canonical_ids = _link_to_min_id(keyed_members, ["group", "clue"]).select(
        "person_id", "other_id"
    )
    people = profiles.select(
        "person_id", "person_name", col("person_id").alias("identity_id")
    )
    return relabel(
        people, "identity_id", materialize(canonical_ids.toDF("node", "component"))
    )


def rank_identities(cast: DataFrame, identities: DataFrame) -> DataFrame:
    """Add the identity's ``id_count``, ``show_count`` and dense ``cast_rank`` to each person id."""
    appearances = skew_join(
        cast.select("person_id", "show_id").distinct(),
        identities,
        ["person_id"],
        sized_by=cast,
    )
    totals = appearances.groupBy("identity_id").agg(
        count_distinct("person_id").alias("id_count"),
        count_distinct("show_id").alias("show_count"),
    )
    ranked = skew_join(identities, materialize(rank_cast(totals)), ["identity_id"])
    return ranked.select(*identities.columns, "id_count", "show_count", "cast_rank")


def person_identity_matching(
    spark: SparkSession, data_dir: str, house: Lakehouse | None = None
) -> DataFrame:
    """Resolve person ids across both cast deliveries, store the identity mapping and rank the deduplicated cast."""
    cast_v1, cast_v2 = map(
        identified_credits, read_tables(spark, data_dir, "raw_cast", "raw_cast_v2")
    )
    cast = cast_v1.unionByName(cast_v2)
    table = (house or Lakehouse.scratch(spark)).silver.table("person_identities")
    return rank_identities(cast, table.overwrite(resolve_identities(cast)).read())
