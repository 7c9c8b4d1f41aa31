"""The operators applied to whole tables of a folder: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (bpe, fm_index, html, language, language_model, near_duplicates, packing, quality, search,
                         spot_signatures, suffix_array, term_scan, token_alignment)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality.quality(documents(spark, tables_dir))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return bpe.round_trip(documents(spark, tables_dir))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language.identify_held_out(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like every twentieth one, found among all of them."""
    return search.similar_documents(documents(spark, tables_dir), F.col("doc_id") % 20 == 0)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand anywhere else."""
    return suffix_array.deduplicated_bytes(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return packing.pack(documents(spark, tables_dir), keep_ids=False)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return fm_index.deduplicated_passages(documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them."""
    return language_model.score_held_out(documents(spark, tables_dir))


def documents_of_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each item of the benchmark best."""
    return term_scan.rank_documents(spark.read.parquet(f"{tables_dir}/benchmark.parquet"), documents(spark, tables_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how alike it is to an edited text's and the next document's."""
    return spot_signatures.compare_with_edited(documents(spark, tables_dir))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align(documents(spark, tables_dir))
