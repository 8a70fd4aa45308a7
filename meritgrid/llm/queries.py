"""The corpus operators with their production settings, as functions of ``(spark, data_dir)`` over whole tables.

Each query that can be expressed in SQL is followed by its DuckDB equivalent, which the tests use as the reference.
"""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.llm import (
    exact_dedup,
    licenses,
    main_text,
    mixing,
    neighbours,
    packing,
    quality,
    substring_dedup,
    warc,
)
from meritgrid.llm.frames import Workspace, materialize, select_texts
from meritgrid.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from meritgrid.sources.tables import table_path

MIN_QUALITY_SCORE = 0.3
MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_repeats": 2}

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_SQL = r"'[^\x20\x09-\x0D]+'"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest id with the same ASCII-lowercased text, and add that text's digest."""
    documents = read_corpus_table(spark, data_dir)
    digests = exact_dedup.lower_ascii(select_texts(documents)).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return exact_dedup.find_exact_duplicates(documents).join(
        digests.hint("merge"), "doc_id"
    )


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Train a classifier on ``labels.quality``, holding out a fifth of the documents for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.train_classifier(
        read_corpus_table(spark, data_dir), labels.filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out of training."""
    scores = quality.score_documents(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a length bucket and a position in a batch."""
    return packing.pack_batches(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, using each at most twice."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir), **MIX)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return each document's word counts and cleaned-text digest."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM placed),
judged AS (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives and return its record with the resolved payload's size and digest."""
    with Workspace(spark) as workspace:
        warc.write_archives(
            read_corpus_table(spark, data_dir, "pages"),
            workspace.path,
            datetime.now(UTC),
        )
        payload_cols = {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
        records = materialize(
            warc.read_records(warc.read_index(spark, workspace.path))
            .withColumns(payload_cols)
            .drop("payload")
        )
    return warc.resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referred AS (
    SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding by inner product, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings),
        embeddings.filter("vec_id % 20 = 0"),
        count=20,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page."""
    texts = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= 0.9 over three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=3, min_percent=90),
    )


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, {_WORD_SQL}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 3 <= n),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = found)
SELECT doc_id, n AS n_shingles, min(found) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
