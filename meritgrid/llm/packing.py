"""Pack documents into training batches with minimal padding.

Documents are split into sequences no longer than the model's context length. Dynamic programming over the histogram
of sequence lengths selects the bucket boundaries to which sequences are padded. Each bucket is then split into batches
that fit a token budget.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.frames import materialize, get_shuffle_partitions
from meritgrid.llm.words import split_batches, word_count

COPIES_PER_RUN = 4_096


def make_token_counter(tokenizer_file: str) -> Callable[[Column], Column]:
    """Create a token-counting UDF from a ``tokenizers`` JSON file, which only the calling process needs to read."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    @F.arrow_udf("long")
    def count_tokens(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        for texts in text_arrays:
            chunks = (
                chunk["text"].to_pylist()
                for chunk in split_batches(
                    [pa.record_batch({"text": texts.fill_null("")})]
                )
            )
            encodings = (
                tokens
                for chunk in chunks
                for tokens in tokenizer.encode_batch(chunk, add_special_tokens=False)
            )
            yield pa.array(map(len, encodings), pa.int64())

    return count_tokens


def optimal_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending boundaries that minimize total padding for a histogram of lengths."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=float
    )
    # min_cost[end] is the minimum padded size of the sequences with the first ``end`` lengths, using the buckets so far.
    min_cost = np.array([0, *[np.inf] * len(lengths)])
    backpointers = []
    for _ in range(min(buckets, len(lengths))):
        prev_cost, starts = min_cost.copy(), [0]
        for end, length in enumerate(lengths, start=1):
            costs = (
                prev_cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            starts.append(int(costs.argmin()))
            min_cost[end] = costs[starts[-1]]
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(sizes_df: DataFrame, max_length: int) -> DataFrame:
    """Assign a ``copy`` index to each row of a document, and split each copy into consecutive sequences.

    Duplicate rows are aggregated before the shuffle and exploded in chunks, so no task holds all rows of a skewed id.
    """
    cumulative_copies = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("size")
    )
    token_start = F.col("piece") * max_length
    return (
        sizes_df.groupBy("doc_id", "size")
        .count()
        .withColumn("until", cumulative_copies)
        .withColumn(
            "run",
            F.expr(f"explode(sequence(until - count, until - 1, {COPIES_PER_RUN}L))"),
        )
        .repartition(get_shuffle_partitions(sizes_df), "doc_id", "run")
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(run, least(run + {COPIES_PER_RUN}, until) - 1))"),
        )
        .withColumn(
            "piece",
            F.explode(
                F.sequence(F.lit(0), F.expr(f"greatest(size - 1, 0) DIV {max_length}"))
            ),
        )
        .withColumns(
            {
                "token_start": token_start,
                "n_tokens": F.least(F.col("size") - token_start, F.lit(max_length)),
            }
        )
        .select("doc_id", "copy", "piece", "token_start", "n_tokens")
    )


def _with_bucket_positions(
    sequences_df: DataFrame, num_sequences: int, seed: int
) -> DataFrame:
    """Assign shuffled zero-based positions within each bucket, using hash stripes so no task holds a whole bucket."""
    shuffle_key = F.xxhash64("doc_id", "copy", "piece", F.lit(seed))
    striped_df = sequences_df.withColumn(
        "stripe", F.pmod(shuffle_key, F.lit(math.isqrt(num_sequences) + 1))
    )
    offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        striped_df.groupBy("bucket", "stripe")
        .count()
        .select("bucket", "stripe", offset.alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "stripe").orderBy(
            shuffle_key, "doc_id", "copy", "piece"
        )
    )
    return striped_df.join(offsets_df, ["bucket", "stripe"]).withColumn(
        "place", F.col("offset") + row_number - 1
    )


def pack_batches(
    documents_df: DataFrame,
    max_length: int = 2_048,
    batch_tokens: int = 65_536,
    buckets: int = 16,
    count_tokens: Callable[[Column], Column] = word_count,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence with its document, token range and batch assignment.

    A sequence covers ``n_tokens`` from ``token_start`` in the ``text`` of a ``doc_id``. Long texts are split, without
    truncation, into sequences numbered by ``piece``. Each occupies a ``slot`` of ``padded_length`` tokens in batch
    ``batch_id`` of its ``bucket``. No batch exceeds ``batch_tokens``, and only a bucket's last batch can be partial.

    Rows with duplicate ids, such as those from upsampling, are all packed and numbered by ``copy``. Null or empty text
    yields one row with 0 tokens and no batch. Rows with a null id are dropped. Order depends only on ids and ``seed``.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a batch that holds at least one sequence of max_length"
        )
    sizes_df = documents_df.filter("doc_id IS NOT NULL").select(
        "doc_id", count_tokens(F.col("text")).alias("size")
    )
    sequences_df = materialize(_split_into_sequences(sizes_df, max_length))
    non_empty_df = sequences_df.filter("n_tokens > 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_bucket_boundaries(histogram, buckets) or [max_length]

    batch_offsets = [0]
    for lower, upper in zip([0, *boundaries], boundaries):
        num_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        batch_offsets.append(
            batch_offsets[-1] + math.ceil(num_sequences / (batch_tokens // upper))
        )

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    batch_size_sql = f"({batch_tokens} DIV padded_length)"
    packed_df = (
        _with_bucket_positions(
            non_empty_df.withColumn("bucket", bucket), sum(histogram.values()), seed
        )
        .withColumn("padded_length", F.get(F.lit(boundaries), "bucket"))
        .withColumn(
            "batch_id",
            F.get(F.lit(batch_offsets), "bucket")
            + F.expr(f"place DIV {batch_size_sql}"),
        )
        .selectExpr(
            *sequences_df.columns,
            "bucket",
            "padded_length",
            "batch_id",
            f"int(place % {batch_size_sql}) AS slot",
        )
    )
    return packed_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )
