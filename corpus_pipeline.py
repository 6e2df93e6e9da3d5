"""A training corpus from raw documents: quality, duplicates, near duplicates, repeated passages, packing.

Each stage works on all that the one before it kept. Its result is written to the session's shared checkpoint
folder and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharos.llm.exact_dedup import drop_exact_duplicates
from pharos.llm.near_dedup import drop_near_duplicates
from pharos.llm.packing import pack_stage
from pharos.llm.quality_rules import keep_good_documents
from pharos.llm.repeated_spans import cut_repeats_stage
from pharos.llm.storage import saved
from pharos.sources.tables import read_table

#: Name and function of each stage; a function takes the session, the documents so far and the data folder.
STAGES = [
    ("quality rules", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``; returns the pieces of the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
