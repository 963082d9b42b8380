"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from watchmill import files
from watchmill.llm.chats import render_participant_views
from watchmill.llm.decontamination import find_contamination
from watchmill.llm.languages import identify_languages, train_language_profiles
from watchmill.llm.licenses import scan_licenses
from watchmill.llm.main_text import extract_main_text
from watchmill.llm.near_duplicates import near_duplicate_classes
from watchmill.llm.packing import split_into_pieces, place_pieces
from watchmill.llm.token_counts import compute_length_histogram


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(
        files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    )


def build_packing_manifest(documents_df: DataFrame) -> DataFrame:
    """Return each piece's packed position, with its token ids replaced by their CRC-32."""
    pieces_df = (
        split_into_pieces(documents_df)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return place_pieces(pieces_df)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document length histogram with totals, quantiles and truncated totals."""
    return compute_length_histogram(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, with 25% ``held_out`` of training to measure accuracy."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    profiles = train_language_profiles(documents_df.filter(~is_held_out))
    texts_df = documents_df.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts_df, profiles).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 2,048-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain benchmark text, per benchmark item."""
    documents_df = read_table(spark, data_dir, "documents")
    return find_contamination(documents_df, read_table(spark, data_dir, "benchmark"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective."""
    return render_participant_views(read_table(spark, data_dir, "conversations"))
