"""The corpus pipeline: from raw documents to token ids, stage by stage.

Every stage takes the documents that the one before it wrote and returns those it keeps,
with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.line_spread import deduplicated_documents
from wardline.llm.mixing import mixed_documents
from wardline.llm.pieces import encoded
from wardline.llm.simhash import without_near_duplicates
from wardline.llm.toxicity import without_toxic
from wardline.session import fresh_folder
from wardline.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents scored as toxic by a model learnt from the ``labels`` table."""
    return without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that many sources share, but for their first place."""
    return deduplicated_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encoded(docs).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        written = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
