"""Turn raw documents into packed training sequences in five stages, each reading the previous stage's stored output.

A stage takes the session, its input documents, and the directory containing the ``documents`` and ``labels`` tables
used to train the two classifiers. All stages but the last preserve the input columns, whatever their names. Every
stage processes full, untruncated texts and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from carequeue.llm.jaccard import drop_near_duplicates
from carequeue.llm.mixing import sample_copy_counts, resample
from carequeue.llm.quality import train_quality_model
from carequeue.llm.queries import (
    DECISION_THRESHOLD,
    build_packed_pieces,
    read_table,
    fit_tempered_mixture,
    fit_toxicity_model,
)
from carequeue.llm.rows import store
from carequeue.sources.scratch import ScratchScope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and duplicate rows get the same score."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.score(_pack_row_with_text(docs))
        .filter(col("score") < DECISION_THRESHOLD)
        .select("document.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty, and ties are kept."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.score(_pack_row_with_text(docs))
        .filter(col("score") >= DECISION_THRESHOLD)
        .select("document.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words are never considered near-duplicates. Rows with a null ID are dropped. For duplicate IDs, the
    row with the greatest text is kept, with ties broken by the greatest values in the remaining columns.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages and upsample small ones, preserving the total token count.

    A null language is predicted like any other, and a null source has no target. Rows with a null ID are dropped. For
    duplicate IDs, the row with the greatest text and source is used, with ties broken by the greatest values in the
    remaining columns.
    """
    return resample(docs, sample_copy_counts(fit_tempered_mixture(docs).rates))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including duplicates, into sequences of 1,024 tokens.

    A null text yields only the end-of-document token. Each piece keeps its token ``ids``, so that
    ``assemble_sequences`` can build one row per sequence.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet to the shared folder.

    Once a stage's output is written, its input and intermediate data are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ScratchScope() as scope:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), name)
            scope.keep_only(docs)
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its text, so that the score column cannot overwrite an input column."""
    return docs.select("text", struct("*").alias("document"))
