"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import fm_index, language, near_duplicates, packing, quality
from keyflow.llm.lineage import cut
from keyflow.llm.textbatch import map_slices, word_spans


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Label documents with the language of their text; those without any letter go."""
    return language.relabel(docs, language.learn(docs))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the rules for their language reject."""
    return quality.keep_good(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near or exact copies."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has too."""
    return fm_index.without_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and place the documents in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicate removal", without_near_copies),
    ("repeated-passage removal", without_repeated_passages),
    ("sequence packing", packed),
]


def kept_documents(spark: SparkSession, tables_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents of a folder, and what each stage but the last keeps of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    yield "input", docs
    for name, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, tables_dir))
        yield name, docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents of a folder."""
    for _, docs in kept_documents(spark, tables_dir):
        kept = docs
    return STAGES[-1][1](spark, kept, tables_dir)


def tokens_by_source(docs: DataFrame) -> DataFrame:
    """The number of documents and of tokens of each source."""
    tokens = map_slices(docs.select("source", "text"), lambda rows, data, offsets: {
        "source": rows.column(0), "tokens": np.diff(word_spans(data, offsets)[2])}, "source string, tokens long")
    return tokens.groupBy("source").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and stage, the documents and tokens that come in and those that the stage removes.

    Tokens are runs of characters other than white space. Packing removes nothing and has no rows.
    """
    counted = [tokens_by_source(docs).select("source", F.lit(number).alias("stage_number"), "documents", "tokens")
               for number, (_, docs) in enumerate(kept_documents(spark, tables_dir))]
    # what a stage keeps comes in at the next one, so each table is counted once
    stages = Window.partitionBy("source").orderBy(F.desc("stage_number"))
    left = lambda name: F.coalesce(F.lag(name).over(stages), F.lit(0))
    names = F.array(*(F.lit(name) for name, _ in STAGES))
    return (reduce(DataFrame.unionByName, counted)
            .withColumns({"documents_removed": F.col("documents") - left("documents"), "tokens_removed": F.col("tokens") - left("tokens")})
            .where(F.col("stage_number") < len(counted) - 1)
            .select("source", (F.col("stage_number") + 1).alias("stage_number"), names[F.col("stage_number")].alias("stage"),
                    "documents", "tokens", "documents_removed", "tokens_removed"))
