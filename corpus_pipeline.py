"""From raw documents to encoded training texts, in five stages.

Each stage works on all that the one before it kept, and its result is written to the
shared folder before the next begins, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session
from quarry.llm import mixing, passages, pieces, quality, simhash
from quarry.sources.tables import read_table

#: Part of the tokens left after cleaning that the mix keeps.
MIX_PART = 0.9


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, by themselves and by their source."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of a mix in which sources have their target weights."""
    return mixing.mix_once(docs, MIX_PART)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The encoded texts: token ids, with their counts and digests."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = session.scratch_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
