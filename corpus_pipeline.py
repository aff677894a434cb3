"""Prepare a training corpus by cleaning, mixing and sharding raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the documents for the next stage. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.decontamination import drop_contaminated
from lakeferry.llm.jobs import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from lakeferry.llm.language_id import drop_rejected, train_language_id
from lakeferry.llm.mixing import apply_mix, round_robin_weights, plan_mix
from lakeferry.llm.near_duplicates import drop_near_duplicates
from lakeferry.llm.sharding import assign_shards, equal_weight_shards
from lakeferry.sources import files
from lakeferry.sources.scratch import scratch_path, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and drop those with no confident match.

    Documents whose text is null or has no letters are dropped. If no document is labelled, all
    other documents are kept.
    """
    return drop_rejected(docs, train_language_id(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with at least 80% five-word shingle similarity.

    Duplicate rows are kept once. Documents with no words or no id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item.

    Documents with no words are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` by id (including null ids) and a distinct ``slot`` to each copy."""
    return assign_shards(docs, equal_weight_shards(SHARDS), spread_by=["text"])


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet to a new directory under ``output_dir`` (scratch
    space by default) and read back. Its intermediate tables are released as soon as it finishes.

    A stage's directory appears only once it is fully written. With ``resume``, existing stage
    directories are reused as is; otherwise an existing one raises ``FileExistsError``.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not files.exists(spark, stage_dir):
            with scratch_scope(spark), closing(
                files.TemporaryFolder(spark, output_dir)
            ) as tmp_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{tmp_dir.path}/{name}")
                files.rename(spark, f"{tmp_dir.path}/{name}", stage_dir)
        elif not resume:
            raise FileExistsError(f"{stage_dir} is from an earlier run")
        docs = spark.read.parquet(files.escape_pattern(stage_dir))
    return docs
