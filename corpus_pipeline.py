"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mix and pack.

Each stage reads the documents that the one before it wrote and returns those it keeps, with all
their columns; the last returns a description of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.decontamination import drop_contaminated
from assay.llm.mixing import mix_sources
from assay.llm.quality import fit_on_labels, keep_graded
from assay.llm.simhash import drop_near_duplicates
from assay.llm.storage import materialize
from assay.llm.token_files import pack_tokens
from assay.sources import read_raw


def keep_sound_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, finds sound more likely than not."""
    return keep_graded(docs, fit_on_labels(spark, sf_dir, docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_raw(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    mixed = mix_sources(docs, weights=(5, 2, 1), share=1.5)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies")))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return pack_tokens(docs)


STAGES = [
    ("quality filter", keep_sound_text),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` of ``sf_dir`` through all stages."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
