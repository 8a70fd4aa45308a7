import pyarrow as pa
from pyspark.sql import functions as F

from meritgrid.llm import words
from meritgrid.llm.frames import (
    Workspace,
    salted_lookup_join,
    deduplicate_by_key,
    with_group_aggregates,
)
from tests.llm.corpus import documents, split_words
from tests.support import rows, session_settings

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    with session_settings(spark, MANY_PARTITIONS):
        aggregated_df = with_group_aggregates(
            skewed_df, ["key"], ["id"], members=F.count("*")
        )
        joined_df = salted_lookup_join(
            skewed_df,
            spark.range(1).selectExpr("id AS key", "7 AS value"),
            ["key"],
            ["id"],
            "left",
        )
        assert rows(aggregated_df.groupBy("members").count()) == [
            (1, 1000),
            (2000, 2000),
        ]
        assert rows(joined_df.groupBy("value").count()) == [(7, 2000), (None, 1000)]
        assert (
            max_partition_fraction(aggregated_df) < 0.15
            and max_partition_fraction(joined_df) < 0.15
        )


def test_deduplicate_by_key_keeps_max_row_per_id(spark):
    documents_df = documents(
        spark,
        [
            (1, None),
            (1, "b", "x"),
            (1, "b", "x"),
            (1, "a", "y"),
            (None, "z"),
            (2, None),
        ],
    )
    assert rows(
        deduplicate_by_key(documents_df, "doc_id", "text"), "doc_id", "text", "source"
    ) == [(1, "b", "x"), (2, None, None)]


def test_workspace_restores_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with Workspace(spark) as workspace:
        assert workspace.keep(spark.range(9).distinct()).count() == 9
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )


def test_tokenizes_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t", " a\x0bb\x0cc\r\nd ", "no\xa0break here\x1f\x00", "é  ß"]
    tokenized = words.TokenizedTexts(pa.array(["skipped", *texts])[1:])
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == list(map(split_words, texts))
    word_counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", words.word_count(F.col("text"))
    )
    assert rows(word_counts_df) == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_split_batches_keeps_texts_intact(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["abc", None, "x" * 50, "", "de", "fghijklm"]
    batches = list(
        words.split_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]]
        )
    )
    assert (
        len(batches) == 3
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
