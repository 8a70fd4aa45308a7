"""Validate the corpus queries on the sample tables using reference SQL, brute-force results or held-out accuracy."""

import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from meritgrid.llm import queries
from tests.llm.corpus import collect_by_id, split_words
from tests.support import assert_tables_equal


def read(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas()


@pytest.mark.parametrize(
    "name",
    ["exact_duplicates", "repeated_passages", "archived_pages", "similar_documents"],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{larger_sample_dir}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_tables_equal(
        getattr(queries, name)(spark, larger_sample_dir).toArrow(), expected
    )


def test_detected_licenses_match_document_notices(spark, larger_sample_dir):
    notices = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    licenses = collect_by_id(
        queries.document_licenses(spark, larger_sample_dir), "licenses"
    )
    for row in read(larger_sample_dir, "documents").itertuples():
        assert {
            name for notice, name in notices.items() if notice in row.text.split("\n")
        } <= set(licenses[row.doc_id])
        assert not licenses[row.doc_id] or re.search(
            "licens|reserved", row.text, re.IGNORECASE
        )


def test_predicts_held_out_quality_labels_without_leakage(
    spark, larger_sample_dir, tmp_path
):
    scores_pdf = queries.quality_scores(spark, larger_sample_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    labelled_pdf = read(larger_sample_dir, "labels").merge(scores_pdf)
    assert (labelled_pdf.predicted == labelled_pdf.quality)[
        labelled_pdf.held_out
    ].mean() >= 0.95

    labelled_pdf["quality"] ^= labelled_pdf.held_out
    labelled_pdf[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    read(larger_sample_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path)), "score") == dict(
        zip(scores_pdf.doc_id, scores_pdf.score)
    )


def test_batches_cover_all_words_with_low_padding_overhead(spark, larger_sample_dir):
    packed_pdf = queries.training_batches(spark, larger_sample_dir).toPandas()
    assert packed_pdf.n_tokens.sum() == sum(
        len(split_words(text)) for text in read(larger_sample_dir, "documents").text
    )
    assert packed_pdf.padded_length.sum() < 1.15 * packed_pdf.n_tokens.sum()


def test_source_totals_match_targets_within_tolerance(spark, larger_sample_dir):
    mix_pdf = queries.source_mix(spark, larger_sample_dir).toPandas()
    totals_pdf = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (
        totals_pdf.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
        and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )
    assert np.allclose(totals_pdf.taken, totals_pdf.target, rtol=0.02)


def test_nearest_neighbour_search_has_high_recall(spark, larger_sample_dir):
    embeddings_pdf = read(larger_sample_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    ids = embeddings_pdf.vec_id.to_numpy()
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, dot_products)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, larger_sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.97 * len(
        expected
    )


def test_extracted_text_matches_article_element(spark, larger_sample_dir):
    expected = {}
    for row in read(larger_sample_dir, "pages").itertuples():
        blocks = re.split(
            "<[^>]*>", row.html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[row.page_id] = (row.url, text, len(text))
    assert (
        collect_by_id(
            queries.page_articles(spark, larger_sample_dir), "url", "text", "n_chars"
        )
        == expected
    )
