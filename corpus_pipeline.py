"""From raw documents to a training mix: identify, deduplicate, decontaminate, weigh.

``run`` applies the stages to a data folder's ``documents``. Every stage is written as Parquet under
the shared working folder and read back by the next, so a stage can be looked at, and a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.decontamination import drop_contaminated
from tallyspark.llm.languages import keep_identified
from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.near_duplicates import drop_near_duplicates
from tallyspark.llm.repeated_passages import drop_repeated_passages
from tallyspark.llm.tables import kept, read


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language; texts in no known language go."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more stay only in the first document that has them."""
    return drop_repeated_passages(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the folder's ``benchmark`` table go."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources get their share of the training words; ``copies`` tells how often to use a document."""
    return mix_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
