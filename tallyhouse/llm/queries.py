"""Queries that run each operator on a full snapshot table and summarise its output per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.packing import split_into_pieces, pack_pieces
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.steps import settle
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.session import new_temp_path
from tallyhouse.sources.snapshot import repartition_if_small, table_path

SEQUENCE_TOKENS = 1024
NEIGHBOURS = 20


def default_vocabulary() -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary, with id 2 as the end-of-document token."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_corpus_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a snapshot table, repartitioning it if it is small because its rows are expensive to process."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, name), table_path(data_dir, name)
    )


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the snapshot's labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return QualityClassifier.fit(read_corpus_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = train_quality_classifier(spark, data_dir).score(
        read_corpus_texts(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    return index.search(
        queries, NEIGHBOURS, index.probes_for_recall(queries, NEIGHBOURS)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_corpus_texts(spark, data_dir), default_vocabulary(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, with a digest of the matched item ids."""
    return find_contamination(
        read_corpus_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_corpus_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    output_dir = new_temp_path(spark, "archives")
    write_archives(read_corpus_texts(spark, data_dir, "pages"), output_dir)
    records = read_archives(spark, output_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    resolved = resolve_revisits(
        settle(records.drop("payload", "headers", "url")), "payload_bytes"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, length and token id checksum."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        default_vocabulary(),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff trigram model."""
    return score_documents(read_corpus_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier corpus lines, returning each document's text and duplicate counts."""
    return dedup_lines(read_corpus_texts(spark, data_dir).select("doc_id", "text"))
