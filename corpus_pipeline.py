"""From raw documents to token counts: the corpus preparation pipeline.

Each stage takes (spark, documents so far, folder of the tables) and returns a
DataFrame; ``run`` writes every stage's result to the cluster's shared folder and
reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.llm.bpe import round_trip_digests, vocabulary_path
from transitlake.llm.decontaminate import drop_contaminated
from transitlake.llm.neardup import drop_near_duplicates
from transitlake.llm.quality import keep_good_documents
from transitlake.llm.tables import Workspace
from transitlake.llm.toxicity import drop_toxic
from transitlake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labelled ones among them."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of each remaining document."""
    return round_trip_digests(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality), ("toxicity", toxicity), ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination), ("BPE encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    work, docs = Workspace(spark, "corpus-pipeline"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
