"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    WorkerSingleton,
    Ragged,
    concat_ranges,
    sanitized_text,
    split_tokens,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")

# Size limit for each worker's cache of words and token ids. The cache is cleared when exceeded.
CACHE_BYTES = 96 * 1024 * 1024

# The tokenizer's per-text overhead equals the cost of several words, so uncached words are joined
# into short texts, delimited by a rare token whose id marks the word boundaries.
WORDS_PER_CALL = 1000
WORDS_PER_TEXT = 20
SEPARATOR = "^"

# A tokenizer is whitespace-insensitive if this text gets the same ids whole and word by word.
SPACING_PROBE = " It's  one\ttext,\nof 12 3 words. \r\n\x0b\x0cÉ ?! "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split it into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 values). ``tokenizer_path`` points to a
    ``tokenizers`` JSON file, which only needs to exist on the driver.

    Null or empty text yields a single piece containing only ``end_id``. Every row is encoded,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(docs.sparkSession, CachingEncoder, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for chunk in iter_text_slices(texts):
                yield _build_piece_batch(
                    doc_ids[chunk],
                    encoder.get().encode(texts[chunk]),
                    max_tokens,
                    end_id,
                )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, output_schema)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so preserves the output."""

    def __init__(self, tokenizer_json: str, remembered_bytes: int = CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = remembered_bytes
        self._forget()
        self._separator = self._run([SEPARATOR]).values
        by_text = self._run([SPACING_PROBE])
        by_word = self._run(SPACING_PROBE.split())
        self._by_word = len(self._separator) == 1 and np.array_equal(
            by_text.values, by_word.values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without special tokens."""
        if not self._by_word:
            return self._run(texts.to_pylist())
        words, codes = split_tokens(texts)
        cache_indices = self._remember(words.cast(pa.string()))
        return Ragged(cache_indices[codes.values], codes.offsets).substitute(self._ids)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's index in the cache."""
        if (
            sum(array.nbytes for array in (self._words, *self._ids))
            > self._remembered_bytes
        ):
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        batches = _chunk_words(
            new_words.to_numpy(zero_copy_only=False).tolist(), WORDS_PER_CALL
        )
        self._ids = Ragged.stacked([self._ids, *map(self._run_words, batches)])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), Ragged.of([], ID_TYPE)

    def _run_words(self, words: list[str]) -> Ragged:
        texts = [
            f" {SEPARATOR} ".join([*chunk, ""])
            for chunk in _chunk_words(words, WORDS_PER_TEXT)
        ]
        ids = self._run(texts).values
        ends = np.flatnonzero(ids == self._separator)
        if len(ends) != len(words):
            return self._run(words)
        return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    def _run(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.of([encoding.ids for encoding in encodings], ID_TYPE)


def _chunk_words(words: list[str], chunk_size: int) -> Iterator[list[str]]:
    return (
        words[start : start + chunk_size] for start in range(0, len(words), chunk_size)
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: Ragged, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    token_counts = encoded.lengths() + 1
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": [
                piece_ids.tobytes()
                for piece_ids in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }
    )
