"""The training-data pipeline: from raw documents to packed sequences.

Every stage takes (spark, docs, folder of tables) and returns what it keeps of
``docs``; ``run`` writes each result to the shared folder and reads it back as
the next stage's input. All stages but the last return the columns of docs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gesso.llm import languages, near_duplicates, packing, phrases, quality
from gesso.llm.common import prepare, written


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones teach."""
    prepare(spark)
    return languages.keep_identified(docs, languages.fit_on_documents(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the trees fitted on quality labels."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_on_labels(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, size=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that do not repeat benchmark items."""
    return phrases.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
