"""From raw documents to a training mix of token ids, in five stages.

Each stage reads what its predecessor wrote, so a failed run loses one stage at
most and no stage depends on the memory of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.bpe import encode_documents
from hirelens.llm.importance import select_by_importance
from hirelens.llm.mixing import mixed_documents
from hirelens.llm.near_documents import near_duplicates
from hirelens.llm.repeated_lines import drop_repeated_lines
from hirelens.session import new_run_dir
from hirelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling towards the labelled quality keeps."""
    return select_by_importance(docs, read_table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the line runs that an earlier one has."""
    return drop_repeated_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all documents without any."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as their source's target takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text read back from them."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_lines_seen_before),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_to_targets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one wrote."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
