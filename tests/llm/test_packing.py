import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meritgrid.llm import packing
from meritgrid.llm.packing import (
    optimal_bucket_boundaries,
    pack_batches,
    make_token_counter,
)
from tests.llm.corpus import collect_by_id, documents
from tests.support import rows


def padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_bucket_boundaries_minimize_padding(buckets):
    for seed in range(20):
        rng = random.Random(seed)
        histogram = {
            length: rng.randrange(1, 1000) for length in rng.sample(range(1, 99), 10)
        }
        *shorter_lengths, max_length = sorted(histogram)
        candidates = [
            [*subset, max_length]
            for subset in combinations(shorter_lengths, min(buckets, 10) - 1)
        ]
        boundaries = optimal_bucket_boundaries(histogram, buckets)
        assert len(boundaries) <= buckets
        assert padded_size(histogram, boundaries) == min(
            padded_size(histogram, candidate) for candidate in candidates
        )


def test_packs_each_token_exactly_once_and_fills_batches(spark):
    rng = random.Random(2)
    sizes = (
        [rng.randrange(1, 150) for _ in range(300)] + [17] * 200 + [64, 128, 100_000]
    )
    docs_df = documents(
        spark, [(doc_id, "w " * size) for doc_id, size in enumerate(sizes)]
    )
    packed_rows = pack_batches(
        docs_df, max_length=64, batch_tokens=500, buckets=4
    ).collect()

    token_offsets = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(packed_rows):
        token_offsets[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert token_offsets == {
        doc_id: list(range(size)) for doc_id, size in enumerate(sizes)
    }

    boundaries = optimal_bucket_boundaries(
        Counter(row.n_tokens for row in packed_rows), 4
    )
    assert all(
        row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        for row in packed_rows
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (length,) = {row.padded_length for row in batch}
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket != batch[0].bucket
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            len(batch) == 500 // length
            or is_last_in_bucket
            and len(batch) < 500 // length
        )
    assert sorted(pack_batches(docs_df.repartition(5), 64, 500, 4).collect()) == sorted(
        packed_rows
    )


def test_packs_duplicate_rows_and_leaves_empty_texts_unbatched(spark):
    packed_df = pack_batches(
        documents(
            spark, [(1, "a b"), (1, "a b"), (1, "c"), (2, None), (3, " "), (None, "d")]
        )
    )
    assert rows(packed_df, "doc_id", "copy", "n_tokens", "batch_id") == [
        *[(1, 0, 1, 0), (1, 1, 2, 1), (1, 2, 2, 1)],
        *[(2, 0, 0, None), (3, 0, 0, None)],
    ]
    assert pack_batches(documents(spark, [])).isEmpty()


def test_numbers_copies_of_skewed_doc_id_across_partitions(spark):
    sequences_df = packing._split_into_sequences(
        spark.range(200_000).selectExpr("7L AS doc_id", "1 + id % 2 AS size"), 64
    )
    assert rows(
        sequences_df.selectExpr(
            "count(*)", "count(DISTINCT copy)", "min(copy)", "max(copy)"
        )
    ) == [(200_000, 200_000, 0, 199_999)]
    assert (
        max(
            count
            for _, count in sequences_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 100_000
    )


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError, match="max_length"):
        pack_batches(documents(spark, []), max_length=10, batch_tokens=9)


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files"
)
def test_counts_tokens_with_tokenizer(spark):
    token_counter = make_token_counter(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    packed_df = pack_batches(
        documents(spark, [(1, "Hello, world!"), (2, None)]), count_tokens=token_counter
    )
    assert collect_by_id(packed_df, "n_tokens") == {1: 4, 2: 0}
