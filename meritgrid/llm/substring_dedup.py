"""Find and remove duplicate passages in a corpus using relative Lempel-Ziv parsing.

A window is a fixed number of consecutive words in one document, and its anchor (minimizer) is the minimum hash of its
short n-grams. Equal windows have equal anchors, so reference blocks are partitioned by anchor: a window's duplicates
can only be in its anchor's block, and parsing against that block is equivalent to parsing against all of them.

1. Split documents into segments, which are runs of windows with the same anchor. Anchors that occur once need no block.
2. Assign each remaining anchor to the block of the first passage that contains it. Consecutive segments of a duplicate
   passage are therefore shuffled together, as one excerpt.
3. Index each block and greedily factorise its excerpts against it. Factors at least one window long are duplicates.

To avoid skew, a hot anchor (one with too many windows, as in boilerplate) is spread over all blocks instead. Each block
emits digests of its distinct windows for that anchor, so that duplicates across blocks are still found.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.frames import (
    Workspace,
    materialize,
    get_shuffle_partitions,
    select_texts,
    with_group_aggregates,
)
from meritgrid.llm.words import (
    TokenizedTexts,
    to_list_array,
    ngram_hashes,
    is_run_start,
    split_batches,
)

WINDOWS_PER_BLOCK = 200_000
# A long document is the reference for several blocks, one per chunk of this many words.
REFERENCE_WORDS = 1_024
HOT_ANCHOR_WINDOWS = 4_096

_SEGMENT_SCHEMA = "doc_id LONG, start LONG, windows LONG, anchor LONG, recurs BOOLEAN"
_EXCERPT_SCHEMA = "block LONG, doc_id LONG, start LONG, crowded BOOLEAN, text STRING"
_MATCH_SCHEMA = "doc_id LONG, start LONG, length LONG, source_id LONG, source_start LONG, digest BINARY"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows with the same anchor. A run in which the anchor ``recurs`` may have internal duplicates."""
    ngram_length = math.ceil(window / 3)
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        ngrams = ngram_hashes(words.hashes(), ngram_length)
        starts = words.gram_starts(window)
        anchors = _sliding_minimum(ngrams, window - ngram_length + 1)[starts]
        is_segment_start = is_run_start(anchors) | is_run_start(words.rows[starts])
        segment_offsets = np.flatnonzero(is_segment_start)
        rows = words.rows[starts[segment_offsets]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts[segment_offsets] - words.offsets[rows],
                "windows": np.diff(segment_offsets, append=len(starts)),
                "anchor": anchors[segment_offsets].view(np.int64),
                "recurs": np.logical_or.reduceat(
                    ~is_segment_start
                    & (ngrams[starts + window - ngram_length] == anchors),
                    segment_offsets,
                ),
            }
        )


def _route_segments(segments: DataFrame, hot_anchor_windows: int) -> DataFrame:
    """Collect each document's segments with a repeated anchor, in order, and assign each a ``reference``."""
    chunk = F.struct("doc_id", F.expr(f"start DIV {REFERENCE_WORDS}"))
    candidates = with_group_aggregates(
        segments,
        ["anchor"],
        ["doc_id", "start"],
        having="occurrences > 1",
        occurrences=F.count("*") + F.count_if("recurs"),
        crowded=F.sum("windows") > hot_anchor_windows,
        first_holder=F.min(chunk),
    )
    reference = F.when(F.col("crowded"), F.xxhash64(chunk)).otherwise(
        F.xxhash64("first_holder")
    )
    route = F.struct("start", "windows", reference.alias("reference"), "crowded")
    return candidates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(route)).alias("routes"),
        F.sum("windows").alias("windows"),
    )


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices followed by one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return [
        rows,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], window: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each run of adjacent segments routed to the same block."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        rows, starts, window_counts, references, is_hot = _flatten_struct_lists(
            batch["routes"]
        )
        is_excerpt_start = (
            is_run_start(rows) | is_run_start(references) | is_run_start(is_hot)
        )
        is_excerpt_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
        excerpt_offsets = np.flatnonzero(is_excerpt_start)
        lengths = np.add.reduceat(window_counts, excerpt_offsets) + window - 1
        shifts = (
            words.offsets[rows[excerpt_offsets]]
            + starts[excerpt_offsets]
            - (np.cumsum(lengths) - lengths)
        )
        yield pa.record_batch(
            {
                "block": references[excerpt_offsets] % blocks,
                "doc_id": batch["doc_id"].take(rows[excerpt_offsets]),
                "start": starts[excerpt_offsets],
                "crowded": is_hot[excerpt_offsets],
                "text": words.joined(
                    np.arange(lengths.sum()) + np.repeat(shifts, lengths), lengths
                ),
            }
        )


def _build_suffix_index(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a block's suffixes by their first ``window`` words, using prefix doubling on the exact word codes.

    Returns, for each position, another position where the same window starts (or -1), and the position of each
    distinct window's first occurrence.
    """
    ranks = words.codes.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        shift = min(prefix_length, window - prefix_length)
        _, ranks = np.unique(
            ranks[:-shift] * len(words.codes) + ranks[shift:], return_inverse=True
        )
        prefix_length += shift
    starts = words.gram_starts(window)
    suffixes = starts[np.argsort(ranks[starts], kind="stable")]
    is_first = is_run_start(ranks[suffixes])
    duplicate_indices = np.flatnonzero(~is_first)
    sources = np.full(len(words.codes), -1)
    sources[suffixes[duplicate_indices - 1]] = suffixes[duplicate_indices]
    sources[suffixes[duplicate_indices]] = suffixes[duplicate_indices - 1]
    return sources, suffixes[is_first]


def _factorise(
    words: TokenizedTexts, sources: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the position, length and source of each factor, greedily extended for as long as the words match.

    A repeated window may straddle the end of a factor, so the parse resumes at the first window that does.
    """
    codes = words.codes
    ends = words.offsets[words.rows + 1]
    match_positions = np.flatnonzero(sources >= 0)
    cursor = 0
    while cursor < len(match_positions):
        position = match_positions[cursor]
        source = sources[position]
        max_length = min(ends[position] - position, ends[source] - source)
        mismatches = (
            codes[position : position + max_length]
            != codes[source : source + max_length]
        )
        length = mismatches.argmax() if mismatches.any() else max_length
        yield position, length, source
        cursor += length - window + 1


def _factorise_block(excerpts: pa.Table, window: int) -> pa.Table:
    """Return a block's factors, plus a row with a ``digest`` for each of its distinct windows with a hot anchor."""
    words = TokenizedTexts(excerpts["text"].combine_chunks())
    doc_ids = excerpts["doc_id"].to_numpy()[words.rows]
    doc_positions = (
        np.arange(len(words.rows))
        + (excerpts["start"].to_numpy() - words.offsets[:-1])[words.rows]
    )
    sources, distinct_starts = _build_suffix_index(words, window)
    factors = np.array(list(_factorise(words, sources, window)), np.int64).reshape(
        -1, 3
    )

    hot_starts = distinct_starts[
        excerpts["crowded"].to_numpy()[words.rows[distinct_starts]]
    ]
    hashes = words.hashes()
    digests = [
        xxhash.xxh3_128_digest(hashes[position : position + window])
        for position in hot_starts
    ]
    hot_windows = np.column_stack(
        [hot_starts, np.full_like(hot_starts, window), hot_starts]
    )
    positions, lengths, source_positions = np.concatenate([factors, hot_windows]).T
    return pa.table(
        {
            "doc_id": doc_ids[positions],
            "start": doc_positions[positions],
            "length": lengths,
            "source_id": doc_ids[source_positions],
            "source_start": doc_positions[source_positions],
            "digest": pa.array([None] * len(factors) + digests, pa.binary()),
        }
    )


def _match_across_blocks(hot_windows: DataFrame) -> DataFrame:
    """Return a factor for each window whose digest occurs in more than one block."""
    location = F.struct("doc_id", "start")
    duplicates = with_group_aggregates(
        hot_windows,
        ["digest"],
        ["doc_id", "start"],
        "earliest != latest",
        earliest=F.min(location),
        latest=F.max(location),
    )
    source = F.when(location == F.col("earliest"), F.col("latest")).otherwise(
        F.col("earliest")
    )
    return duplicates.withColumns(
        {"source_id": source["doc_id"], "source_start": source["start"]}
    ).select(hot_windows.columns)


def _find_long_factors(
    texts: DataFrame, window: int, hot_anchor_windows: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    with Workspace(texts.sparkSession) as workspace:
        segments = workspace.keep(
            texts.mapInArrow(
                partial(_split_into_segments, window=window), _SEGMENT_SCHEMA
            )
        )
        routes = workspace.keep(_route_segments(segments, hot_anchor_windows))
        blocks = max(
            (routes.agg(F.sum("windows")).first()[0] or 0) // WINDOWS_PER_BLOCK,
            get_shuffle_partitions(texts),
        )
        block_results = workspace.keep(
            texts.join(routes.select("doc_id", "routes").hint("merge"), "doc_id")
            .mapInArrow(
                partial(_extract_excerpts, window=window, blocks=blocks),
                _EXCERPT_SCHEMA,
            )
            .groupBy("block")
            .applyInArrow(
                lambda excerpts: _factorise_block(excerpts, window), _MATCH_SCHEMA
            )
        )
        cross_block_factors = _match_across_blocks(
            block_results.filter("digest IS NOT NULL")
        )
        return materialize(
            block_results.filter("digest IS NULL")
            .unionByName(cross_block_factors)
            .drop("digest")
        )


def find_repeated_passages(
    documents: DataFrame, window: int = 50, hot_anchor_windows: int = HOT_ANCHOR_WINDOWS
) -> DataFrame:
    """Find passages of ``length`` words at ``start`` in ``doc_id`` that recur at ``source_start`` in ``source_id``.

    Each has at least ``window`` words, and together they cover every repeated window. Passages may overlap, and the
    source may be the same document. Word positions are zero-based.
    """
    return _find_long_factors(select_texts(documents), window, hot_anchor_windows)


def _remove_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        rows, starts, lengths = _flatten_struct_lists(batch["factors"])
        factor_starts = words.offsets[rows] + starts
        n_bins = len(words.rows) + 1
        coverage = np.cumsum(
            np.bincount(factor_starts, minlength=n_bins)
            - np.bincount(factor_starts + lengths, minlength=n_bins)
        )
        is_removed = coverage[:-1] > 0
        n_words = np.diff(words.offsets)
        n_removed = np.bincount(words.rows[is_removed], minlength=len(batch))

        run_starts = np.flatnonzero(is_run_start(is_removed) | is_run_start(words.rows))
        span_starts = run_starts[is_removed[run_starts]]
        span_lengths = np.diff(run_starts, append=len(is_removed))[
            is_removed[run_starts]
        ]
        span_rows = words.rows[span_starts]
        spans = pa.StructArray.from_arrays(
            [span_starts - words.offsets[span_rows], span_lengths], ["start", "length"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_removed,
                "spans": to_list_array(
                    spans, np.bincount(span_rows, minlength=len(batch))
                ),
                "text": words.joined(np.flatnonzero(~is_removed), n_words - n_removed),
            }
        )


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 50, hot_anchor_windows: int = HOT_ANCHOR_WINDOWS
) -> DataFrame:
    """Remove every word covered by a duplicate window, including overlapping and same-document duplicates.

    Returns ``n_words``, ``n_removed``, the removed ``spans`` and the remaining words as space-joined ``text`` for each
    ``doc_id``. All occurrences are removed, including the first, and words are compared without normalisation. Texts
    are never truncated; those shorter than a window lose no words, and null is treated as empty. Rows with a null id
    are dropped, and rows that share an id are deduplicated by keeping the greatest text. ``hot_anchor_windows`` only
    affects how the work is partitioned.
    """
    texts = select_texts(documents)
    factors = _find_long_factors(texts, window, hot_anchor_windows)
    factors_by_doc = factors.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("factors")
    )
    schema = "doc_id LONG, n_words LONG, n_removed LONG, spans ARRAY<STRUCT<start: LONG, length: LONG>>, text STRING"
    return texts.join(factors_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_factors, schema
    )
