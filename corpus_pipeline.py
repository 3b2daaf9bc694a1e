"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all that the stage before
it kept. ``run`` applies them one after another and stores what each returns, so a lost
executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jobs, line_dedup, packing, quality, secrets, simhash_dedup
from marquee.plans.paths import run_folder
from marquee.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_representatives(docs, shingle=3, max_distance=3)


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that look live."""
    return secrets.redact_secrets(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("secret scans", redact_credentials),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
