"""Vectorized helpers for processing a batch of texts inside a task.

Most words in a batch are repeats, so texts are tokenized and dictionary-encoded. Expensive work
runs once per distinct token, and the results are mapped back with array lookups.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.llm.corpus import text_or_empty

# Working memory is a small multiple of this, or of the longest text if that is larger.
SLICE_BYTES = 4 * 1024 * 1024

# Scripts written without spaces, in which every character counts as a word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"


class Ragged(NamedTuple):
    """A ragged array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """Build a ragged array from nested sequences."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets(list(map(len, rows))),
        )

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays, in order."""
        lengths = np.concatenate([array.lengths() for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace every value ``v`` with the entire row ``v`` of ``lookup``."""
        starts = lookup.offsets[self.values]
        lengths = lookup.offsets[self.values + 1] - starts
        return Ragged(
            lookup.values[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


class WorkerSingleton:
    """An object built from broadcast data once per Python worker and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], data: str | pa.Table
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["data"])
        return state["built"]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunks(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices that each cost at most ``budget`` plus one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, keeping each text intact."""
    return chunks(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def sanitized_text() -> Column:
    """Return an Arrow-safe ``text`` column: non-null, with invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty())


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice of texts at a time."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(map_batch, return_type)(sanitized_text())


def split_tokens(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the distinct tokens and each text's token indices."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_words(texts: pa.Array, punctuation: str = "") -> tuple[pa.Array, Ragged]:
    """Like :func:`split_tokens`, but tokens are lowercased runs of letters and digits.

    Other characters are delimiters, except those in ``punctuation``, which become separate tokens.
    """
    tokens, token_codes = split_tokens(texts)
    single_char_pattern = f"([{UNSPACED_SCRIPTS}{punctuation}])"
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(tokens), single_char_pattern, r" \1 "
    )
    words, word_codes = _dictionary_encode(
        pc.split_pattern_regex(spaced, rf"[^\pL\pM\pN{punctuation}]+")
    )
    return words, token_codes.substitute(word_codes)


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode lists of strings, dropping empty strings from each list."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    non_empty = Ragged(
        np.delete(codes, empty_idx), offsets - np.searchsorted(empty_idx, offsets)
    )
    return encoded.dictionary, non_empty
