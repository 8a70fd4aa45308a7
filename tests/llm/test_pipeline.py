"""Tests for the corpus pipeline, using sample documents plus synthetic duplicates and a synthetic corrupted text."""

from collections import Counter

import pytest

import corpus_pipeline
from meritgrid.llm.frames import materialize
from meritgrid.llm.queries import read_corpus_table
from tests.llm.corpus import documents, replace_random_words, split_words


def test_each_stage_processes_previous_stage_output(spark, larger_sample_dir):
    high_quality_df = read_corpus_table(spark, larger_sample_dir, "labels").where(
        "quality = 1"
    )
    long_docs_df = (
        read_corpus_table(spark, larger_sample_dir)
        .join(high_quality_df, "doc_id")
        .where("n_chars > 3000")
        .orderBy("doc_id")
    )
    first, second, third = (row.text for row in long_docs_df.take(3))
    corrupted_text = " ".join(f"{word}!!" for word in third.upper().split())
    texts = [
        first,
        second,
        third,
        corrupted_text,
        first,
        replace_random_words(second, 3, 1),
        " ".join([third] * 100) + first,
    ]
    records = [
        (doc_id, text, [None, "a"][doc_id % 2]) for doc_id, text in enumerate(texts)
    ]
    docs_df = input_df = documents(spark, [*records, records[2], (None, first, "a")])

    stage_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, larger_sample_dir))
        assert docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) <= set(
            input_df.collect()
        )
        stage_ids.append(sorted(row.doc_id for row in docs_df.collect()))
    assert stage_ids[:3] == [[0, 1, 2, 4, 5, 6], [1, 2, 4, 5, 6], [1, 2, 4, 6]]
    assert (
        set(stage_ids[3]) <= set(stage_ids[2])
        and max(Counter(stage_ids[3]).values()) == 2
    )

    token_counts_df = (
        corpus_pipeline.pack_batches(spark, docs_df, larger_sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: stage_ids[3].count(doc_id) * len(split_words(texts[doc_id]))
        for doc_id in stage_ids[3]
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_text_and_empty_input(spark, sample_dir, name, stage):
    expected = {"exact_dedup": [2], "source_mixing": []}.get(name, [1, 2])
    result_df = stage(spark, documents(spark, [(1, None), (2, "")]), sample_dir)
    assert sorted(row.doc_id for row in result_df.collect()) == expected
    assert stage(spark, documents(spark, []), sample_dir).isEmpty()


def test_end_to_end_run_packs_most_sample_documents(spark, sample_dir):
    packed_pdf = corpus_pipeline.run(spark, sample_dir).toPandas()
    assert (
        0.6
        < packed_pdf.doc_id.nunique() / read_corpus_table(spark, sample_dir).count()
        < 0.9
    )
    assert (
        set(packed_pdf["copy"]) == {0, 1}
        and not packed_pdf.duplicated(["batch_id", "slot"]).any()
    )
