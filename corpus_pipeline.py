"""From crawled documents to training tokens: the stages and a function that runs them in order.

Each stage takes the session, the documents its predecessor kept and the folder of source
tables. Between stages the documents are written as Parquet, so a stage can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.llm import byte_pair_encoding, decontamination, near_duplicates, quality_classifier, repeated_passages
from skuline.llm.shared_tables import stored
from skuline.session import read_table

LEAST_QUALITY = 0.7


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier learnt from the table ``labels`` scores 0.7 or more."""
    model = quality_classifier.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.with_scores(docs, model, "__score")
    return scored.where(F.col("__score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word runs."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage of 50 or more words only where it stands first."""
    return repeated_passages.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of an item of the table ``benchmark``, or consist mostly of shorter items."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), short_share=0.5)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``tokens`` (ids and byte offsets) and ``n_tokens``, by the rank file in the folder TOKENIZER_DIR."""
    ranks = byte_pair_encoding.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pair_encoding.with_tokens(docs, ranks).withColumn("n_tokens", F.expr("octet_length(tokens.ids) div 4"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "-"))
    return docs
