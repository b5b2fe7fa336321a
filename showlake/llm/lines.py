"""Delete runs of lines that have occurred before, found by winnowing.

After Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003). A window is
the shortest run from a line on, or up to a line, that is long enough to count. Its least line hash is a fingerprint.
Equal runs choose equal fingerprints, so joining the fingerprints' positions is guaranteed to touch every repeat.

A shared fingerprint is extended both ways, to every window around it. Those are matched by their hash against their
first occurrence, never pair by pair, so a line that a third of all documents hold costs no more than any other.
Matched windows overlap to form the whole repeated run. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from showlake.functions.binding import let
from showlake.llm.frames import get_unused_column_names
from showlake.operators.skew import skew_join
from showlake.scratch import materialize

MIN_LINES = 3
MIN_CHARS = 200


def deduplicate_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Delete from ``text`` each run of ``min_lines`` lines or ``min_chars`` characters that began at an earlier place.

    Earlier means in a document of smaller ``doc_id``, or further up in the same one. Lines end at a line feed and are
    compared without outer spaces, tabs and carriage returns. Blank lines are passed over and stay. ``removed_lines``
    lists the numbers of the deleted lines, from 0.

    Null and empty texts stay as they are, and a text may become empty. Rows equal in id and text are one document and
    get the same result. Different texts under one id are ordered by their hash, and a null id comes first. Very long
    texts are read whole, an empty table stays empty, and a column named ``removed_lines`` is replaced.
    """
    document, removed = get_unused_column_names(docs, "document", "removed")
    keyed = docs.withColumn(
        document, struct(col("doc_id").alias("id"), xxhash64("text").alias("text"))
    )
    windows = let(
        _hash_nonblank_lines(col("text")),
        lambda lines: _build_line_windows(lines, min_lines, min_chars),
    )
    outlines = materialize(
        keyed.select(col(document).alias("document"), windows.alias("windows"))
    )
    later = _find_duplicate_lines(
        _expand_anchor_windows(outlines, _find_duplicate_fingerprints(outlines))
    ).toDF(document, removed)

    cleaned = let(split("text", "\n"), lambda lines: _drop_lines(lines, col(removed)))
    results = {
        "text": when(isnull(removed), col("text")).otherwise(cleaned),
        "removed_lines": coalesce(removed, array().cast("array<int>")),
    }
    return (
        keyed.join(later, document, "left").withColumns(results).drop(document, removed)
    )


def _hash_nonblank_lines(text: Column) -> Column:
    """The ``hash``, ``number`` and length in ``chars`` of each line that is not blank."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))

    def described(line: Column, number: Column) -> Column:
        return struct(
            xxhash64(line).alias("hash"),
            number.alias("number"),
            length(line).alias("chars"),
        )

    return F.filter(transform(trimmed, described), lambda line: line["chars"] > 0)


def _build_line_windows(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Each window's ``fingerprint`` (its least line), the ``hash`` of all its lines, and their ``numbers``."""

    def counts(chars: Column) -> Column:
        total = aggregate(chars, lit(0), lambda so_far, more: so_far + more)
        return (size(chars) == min_lines) | (total >= min_chars)

    def is_window(chars: Column) -> Column:
        without_last, without_first = (
            F.slice(chars, start, size(chars) - 1) for start in (1, 2)
        )
        return counts(chars) & ~(counts(without_last) & counts(without_first))

    def beginning(ahead: Column) -> Column:
        runs = transform(ahead, lambda _, last: F.slice(ahead, 1, last + 1))
        return F.filter(runs, lambda run: let(run["chars"], is_window))

    def described(run: Column) -> Column:
        fingerprint = array_min(run).dropFields("chars").alias("fingerprint")
        return struct(
            fingerprint,
            xxhash64(run["hash"]).alias("hash"),
            run["number"].alias("numbers"),
        )

    runs = transform(
        lines, lambda _, first: let(F.slice(lines, first + 1, min_lines), beginning)
    )
    return transform(flatten(runs), described)


def _find_duplicate_fingerprints(outlines: DataFrame) -> DataFrame:
    """The ``document`` and line ``number`` of each fingerprint that is also chosen at another position."""
    # On structs, array_distinct would compare all pairs.
    chosen = sort_array(col("windows")["fingerprint"])
    distinct = let(
        chosen,
        lambda picks: F.filter(
            picks, lambda pick, at: ~pick.eqNullSafe(get(picks, at - 1))
        ),
    )
    positions = outlines.select("document", inline(distinct))
    shared = materialize(
        positions.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    return skew_join(positions, shared, ["hash"], "semi").select("document", "number")


def _expand_anchor_windows(outlines: DataFrame, anchors: DataFrame) -> DataFrame:
    """The windows that reach up and down from each anchor, with the ``place`` at which they begin."""
    windows = outlines.select("document", inline("windows")).withColumn(
        "number", col("fingerprint")["number"]
    )
    place = struct("document", col("numbers")[0].alias("line")).alias("place")
    return materialize(
        windows.join(anchors, ["document", "number"], "semi").select(
            "hash", "numbers", place
        )
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """For each document, the sorted numbers of the lines in windows that are not the first of their kind."""
    firsts = materialize(windows.groupBy("hash").agg(F.min("place").alias("first")))
    later = skew_join(windows, firsts, ["hash"]).filter(col("place") > col("first"))
    lines = later.select("place.document", explode("numbers").alias("number"))
    return lines.groupBy("document").agg(sort_array(collect_set("number")))


def _drop_lines(lines: Column, numbers: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
    return array_join(transform(kept, lambda number: lines[number]), "\n")
