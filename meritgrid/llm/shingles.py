"""Word shingle sets and frequency-based candidate filters for Jaccard similarity.

Each shingle is a 64-bit hash. Two sets with a Jaccard similarity of ``percent`` overlap in at least that percentage of
each, which gives two exact filters. A set with too many unshared shingles cannot match any other set. And two similar
sets must have a shingle in common among their rarest few, called probes (prefix filtering).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.frames import with_group_aggregates
from meritgrid.llm.words import (
    TokenizedTexts,
    to_list_array,
    ngram_hashes,
    is_run_start,
    split_batches,
)


def _compute_shingles(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text shorter than ``length`` words forms a single shingle."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, length)
    shingle_sets = []
    for start, stop in zip(words.offsets, words.offsets[1:]):
        if stop - start < length:
            shingle_sets.append(ngram_hashes(hashes[start:stop], stop - start))
        else:
            shingles = np.sort(ngrams[start : stop - length + 1])
            shingle_sets.append(shingles[is_run_start(shingles)])
    return shingle_sets


def _to_arrow_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64), map(len, shingle_sets)
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.select(["doc_id", "copies"]).append_column(
            "shingles", _to_arrow_array(_compute_shingles(batch["text"], length))
        )


def build_shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    """Compute the ``shingles`` of each ASCII-lowercased ``text``, keeping its ``doc_id`` and ``copies``."""
    return texts.mapInArrow(
        partial(_shingle_batches, length=length),
        "doc_id LONG, copies LONG, shingles ARRAY<LONG>",
    )


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], length: int, percent: int
) -> Iterator[pa.RecordBatch]:
    max_sampled_hash = np.uint64((2**64 - 1) * min(2 * (100 - percent), 100) // 100)
    for batch in split_batches(batches):
        shingle_sets = _compute_shingles(batch["text"], length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "witnesses": _to_arrow_array(
                    [
                        shingles[shingles <= max_sampled_hash]
                        for shingles in shingle_sets
                    ]
                ),
            }
        )


def summarise_shingle_sets(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Return each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its ``witnesses``.

    Witnesses are shingles sampled by hash range, at twice the fraction by which similar sets may differ. For most texts
    this sample is enough to rule out any match, at a much lower cost than counting every shingle.
    """
    schema = "doc_id LONG, n_shingles LONG, digest BINARY, witnesses ARRAY<LONG>"
    return texts.mapInArrow(
        partial(_summarise_batches, length=length, percent=percent), schema
    )


def count_unshared_witnesses(summaries: DataFrame) -> DataFrame:
    """Count the witnesses unique to each distinct set as ``unshared``, keyed by the set's lowest ``doc_id``."""
    distinct_sets = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("witnesses").alias("witnesses")
    )
    postings = distinct_sets.select("doc_id", F.explode("witnesses").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    return (
        frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )


def find_shared_probes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return a row with ``doc_id`` and ``shingle`` for each probe that also occurs in another set.

    A set's ``centrality`` sums its probes' document frequencies. Among near-duplicates, the original has the highest.
    """
    postings = shingle_sets.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_postings = with_group_aggregates(
        postings, ["shingle"], ["doc_id"], having="holders > 1", holders=F.count("*")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    prefix_length = F.expr(
        f"int(greatest(size(shared) - (size * {percent}L + 99) DIV 100 + 1, 0))"
    )
    return (
        shared_postings.repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(rarest_first.alias("shared"))
        .select("doc_id", F.slice("shared", 1, prefix_length).alias("probes"))
        .withColumn(
            "centrality",
            F.expr(
                "aggregate(probes.holders, 0L, (total, holders) -> total + holders)"
            ),
        )
        .select("doc_id", "centrality", F.explode("probes.shingle").alias("shingle"))
    )
