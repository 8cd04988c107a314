"""The operators applied to whole stored tables, each from (spark, data_dir) to a result of one row per document or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.bpe import encode_documents
from hirelens.llm.importance import select_by_importance
from hirelens.llm.lexical_search import lexical_search
from hirelens.llm.mixing import mix_sources
from hirelens.llm.near_documents import near_duplicates
from hirelens.llm.near_vectors import near_duplicate_vectors
from hirelens.llm.personal_data import personal_data_summary
from hirelens.llm.repeated_lines import drop_repeated_lines
from hirelens.llm.repeated_passages import drop_repeated_passages
from hirelens.llm.top_products import top_products
from hirelens.llm.toxicity import score_toxicity
from hirelens.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is held out from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), usable=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text read back from them."""
    return encode_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that occurred before."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether resampling keeps it, learned from documents that are not held out."""
    chosen = select_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), usable=~held_out())
    return chosen.select("doc_id", held_out().alias("held_out"), "log_weight", "draw", "kept")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, data_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 50 bytes from earlier documents go."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=80)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    return personal_data_summary(read_table(spark, data_dir, "documents"))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with the text of every benchmark item."""
    return lexical_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
