"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
all their columns; the last returns the packed pieces.  ``run`` writes every
stage's result as a Parquet table under the shared checkpoint folder and reads it
back for the next, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from canvasflow.llm.common import read_table, stored
from canvasflow.llm.exact_dedup import drop_copies
from canvasflow.llm.mixing import mixed
from canvasflow.llm.packing import pack
from canvasflow.llm.rule_ledger import keep_passing
from canvasflow.llm.simhash import drop_near_duplicates
from canvasflow.llm.tokenizers import TokenizerFile


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the rules reject."""
    return keep_passing(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks."""
    return mixed(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the mix into sequences; one row for each piece, with its tokens."""
    return pack(docs, TokenizerFile.read("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
