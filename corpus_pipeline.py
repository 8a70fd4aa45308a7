"""Build training batches from raw documents: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All but the last return rows of ``docs`` with every column unchanged, including extra columns. They drop
rows with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the row with the greatest text. Null text is treated
as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.llm import exact_dedup, jaccard_join, mixing, packing, quality
from meritgrid.llm.frames import Workspace, deduplicate_by_key, materialize
from meritgrid.llm.queries import (
    MIN_QUALITY_SCORE,
    MIX,
    train_quality_model,
    read_corpus_table,
)


def _select_documents(
    docs: DataFrame, selection: DataFrame, copies_expr: str = "1"
) -> DataFrame:
    """Return the documents in ``selection``, each repeated the number of times given by the SQL ``copies_expr``."""
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", "source").select(
        "doc_id", F.struct("*").alias("document")
    )
    selected_ids = selection.selectExpr(
        f"explode(array_repeat(doc_id, {copies_expr})) AS doc_id"
    )
    return unique_docs.join(selected_ids.hint("merge"), "doc_id").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in the data directory."""
    scores = quality.score_documents(docs, train_quality_model(spark, sf_dir))
    return _select_documents(docs, scores.filter(F.col("score") >= MIN_QUALITY_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id in each group."""
    return _select_documents(
        docs, exact_dedup.find_exact_duplicates(docs).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles)."""
    return _select_documents(
        docs, jaccard_join.find_near_duplicates(docs).filter("doc_id = component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears 0, 1 or 2 times in the output."""
    return _select_documents(docs, mixing.mix_sources(docs, **MIX), "copies")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into sequences and assign each a position in a batch."""
    return packing.pack_batches(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *selection_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in selection_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
