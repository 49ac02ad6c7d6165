"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it kept: texts of poor quality go, one document of
each group of near duplicates stays, documents that contain benchmark texts go, personal
data and secrets are masked, and the rest is encoded. ``run`` writes each stage's result
to the shared folder before the next one reads it, so a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.benchmark_overlap import find_overlap, is_contaminated
from roadcount.llm.near_duplicates import near_duplicate_classes
from roadcount.llm.personal_data import fit_span_model, masked, span_finder
from roadcount.llm.quality import ACCEPTED, fit_quality_model, quality_scorer
from roadcount.llm.sentence_pieces import encode_documents
from roadcount.llm.texts import read_table
from roadcount.session import new_run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least the accepted one."""
    score = quality_scorer(spark, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) >= ACCEPTED)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of each class of near duplicates. Of rows that
    repeat an id one stays; rows without an id all stay."""
    copies = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct().hint("merge")
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share less than a twentieth of their words with benchmark items."""
    return find_overlap(docs, read_table(spark, sf_dir, "benchmark")).where(~is_contaminated()).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    find = span_finder(spark, fit_span_model())
    found = docs.select(*docs.columns, find(F.col("text")).alias("_found"))
    text = found.withColumn("text", masked(F.col("text"), F.col("_found")))
    return text.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark texts", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``: doc_id, ids, n_pieces, restored."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
