"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of the session, the documents that the stage before
left, and the folder with the other tables.  :func:`run` writes what each stage
returns to the shared work folder and reads it back as the next one's input, so
a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.contamination import decontaminate
from carestar.llm.frames import read_table, set_aside, staged
from carestar.llm.language import identify, learn_languages
from carestar.llm.mixing import mix, mixing_thresholds
from carestar.llm.near_duplicates import drop_near_duplicates
from carestar.llm.packing import pack_documents, tokenizer_ranks


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found.

    Null texts and those without letters have none, and go.
    """
    own, restored = set_aside(docs, "text", "lang")
    judged = identify(own, learn_languages(docs)).where("not lang_rejected")
    return restored(judged.withColumn("lang", F.col("lang_pred")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id; texts without words all stay."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items; those that are mostly such passages go."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions, null being one; a document taken twice is there twice."""
    own, restored = set_aside(docs, "doc_id", "text", "source")
    copies = F.sequence(F.lit(1), F.col("copies"))
    return restored(mix(own, mixing_thresholds(own)).where("copies > 0").withColumn("_copy", F.explode(copies)))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length that together hold every document; none for an empty table."""
    return pack_documents(docs, tokenizer_ranks())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mixing", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
