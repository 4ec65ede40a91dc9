"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. Nulls, empty and long texts, ties and duplicate
rows are handled as documented by the stage's operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from obsflow.llm.frames import materialize, unwrap_documents, workspace, wrap_documents
from obsflow.llm.lines import drop_repeated_lines
from obsflow.llm.mixing import mix_sources
from obsflow.llm.packing import pack_documents
from obsflow.llm.quality import drop_low_quality
from obsflow.llm.queries import load
from obsflow.llm.simhash import drop_near_duplicates
from obsflow.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or whose source mostly fails the rules."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document and recompute ``n_chars`` for changed documents.

    Every document is retained, even if all of its lines are dropped.
    """
    deduplicated = drop_repeated_lines(wrap_documents(docs, col("doc_id"), col("text")))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("doc.n_chars"))
    return unwrap_documents(deduplicated, text=col("text"), n_chars=n_chars)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, downweighting large sources. Repeated documents keep their id."""
    return mix_sources(docs, annotate=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences that each reflect the source mixture.

    Returns one row per document segment.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_dir).write.parquet(arguments.output)
