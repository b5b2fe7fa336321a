"""NumPy idioms for the ragged data that tasks work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several pieces begins when they are laid end to end."""
    return np.cumsum(lengths) - lengths


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all elements of several ranges: the number of the element's range, and the element."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths))[owners],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), dtype=bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def mix_bits64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit unsigned values. The shifts and multipliers are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flatten_list_array(
    column: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a column's lists of numbers, and all their elements end to end."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()


class TopKAccumulator:
    """For each of several searches its best candidates, highest score first and ties to the smaller number.

    Places that are not filled yet have the score minus infinity.
    """

    def __init__(self, searches: int, places: int) -> None:
        self.scores = np.full((searches, places), -np.inf)
        self.candidates = np.zeros((searches, places), dtype=np.int64)

    def bar(self, searches: np.ndarray) -> np.ndarray:
        """The score of the last place of these searches."""
        return self.scores[searches, -1]

    def offer(
        self, searches: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        """Consider each candidate, with its score, for the search at the same index."""
        places = self.scores.shape[1]
        touched, offers = np.unique(searches, return_counts=True)
        searches = np.append(np.repeat(touched, places), searches)
        candidates = np.append(self.candidates[touched], candidates)
        scores = np.append(self.scores[touched], scores)
        kept = np.lexsort((candidates, -scores, searches))[
            lengths_to_offsets(offers + places)[:, None] + np.arange(places)
        ]
        self.scores[touched], self.candidates[touched] = scores[kept], candidates[kept]
