"""Batch word tokenization. A word is a maximal run of characters other than ASCII whitespace."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time. Per-word arrays use about 20x the memory of the source text.
SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
            // SLICE_BYTES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``length`` hashes."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, length):
        ngrams *= _MULTIPLIER
        ngrams += hashes[shift : shift + count]
    return ngrams


class TokenizedTexts:
    """Flattened, dictionary-encoded words for a batch of texts. Null texts are treated as empty.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``. Text ``t`` starts at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.offsets = np.searchsorted(self.rows, np.arange(len(texts) + 1))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of ``length`` words that lie within a single text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``positions``, in order, into space-separated strings of ``counts`` words each."""
        words = self.vocabulary.take(self.codes[positions]).cast(pa.string())
        return pc.binary_join(to_list_array(words, counts), " ")


def to_list_array(values: np.ndarray | pa.Array, counts: Iterable[int]) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), values)
