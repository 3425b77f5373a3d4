"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py SNAPSHOT OUTPUT

The snapshot directory contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import unique_column_name
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.packing import split_into_pieces, pack_pieces
from tallyhouse.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    read_corpus_texts,
    default_vocabulary,
    train_quality_classifier,
)
from tallyhouse.llm.steps import shuffle_cleanup
from tallyhouse.session import build_session
from tallyhouse.sources.files import IterationCheckpointer, cleanup_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the snapshot's labels. Keep all if there are no labels."""
    return train_quality_classifier(spark, sf_dir).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and recompute ``n_chars``. Drop documents that lose all their lines."""
    removed_col = unique_column_name(docs, "removed_lines")
    has_removed_lines = size(removed_col) > 0
    deduped = dedup_lines(docs, removed_column=removed_col).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
    return deduped.drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the snapshot's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack documents, returning one row per piece with its token ids, sequence and offset in the sequence."""
    return pack_pieces(
        split_into_pieces(docs, default_vocabulary(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, checkpointing each stage's output to Parquet."""
    docs = read_corpus_texts(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    with shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = checkpointer.conclude(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("snapshot")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.snapshot).write.parquet(args.output)
    finally:
        cleanup_run_dir(spark)


if __name__ == "__main__":
    main()
