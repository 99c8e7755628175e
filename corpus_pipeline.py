"""Prepares the documents of a folder for language-model training, one stored stage after another.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it kept, and
returns a DataFrame. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.llm import bpe, mixing, private_data, quality_trees, shingle_join
from fleetwatch.llm.common import materialize
from fleetwatch.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the boosted trees reject go; the trees are fitted on the folder's labels."""
    model = quality_trees.fit_quality(docs, read_table(spark, root, "labels"))
    return quality_trees.drop_low_quality(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates stays: the one with the smallest id."""
    return shingle_join.keep_one_of_each_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data in the texts gives way to the name of its kind."""
    return private_data.redact(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of small languages are repeated until the smoothed token targets are met."""
    return mixing.repeat_documents(docs, mixing.fit_domains(mixing.labelled_languages(docs, read_table(spark, root, "labels"))))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document with the vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return bpe.encode_documents(docs, f.read(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", redact_private_data),
    ("mixing", mix_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
