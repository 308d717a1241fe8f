"""Five-stage pipeline that turns raw documents into training shards.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains the Parquet tables `documents` and `benchmark`. Each stage reads the materialized
output of the previous one, so losing an executor recomputes at most part of one stage. Every stage
preserves its input columns and accepts an empty table. See the individual operators for how nulls,
ties and duplicate rows are handled.
"""

import sys
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from signalyard.llm import decontamination, language, mixing, near_duplicates, sharding
from signalyard.llm.queries import (
    MIX_MAX_RATE,
    MIX_SHARE,
    SHARDS,
    read_table,
    source_weights,
)
from signalyard.session import build_session
from signalyard.sources.scratch import RollingScratchSpace, materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction.

    The model is trained on labelled rows; a null `lang` only excludes a row from training. Null and
    empty texts are dropped, and duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_confidence(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with at least 80% five-word shingle similarity.

    Rows with no id or no words are kept. Rows that share an id are deduplicated to one.
    """
    return near_duplicates.drop_near_duplicates(docs, 0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to each source's target share, preserving their ids.

    A null source is treated as a separate source, a null text counts as zero words, and identical
    rows are sampled identically.
    """
    return mixing.mix_documents(
        docs, {"source": source_weights}, total_share=MIX_SHARE, max_rate=MIX_MAX_RATE
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard.

    No rows are dropped. Rows with the same id, or a null id, share a shard and are spread over it.
    """
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, storing each one's result in `spark.checkpoint.dir`.

    A stage's tables are removed once the next stage has stored its result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with closing(RollingScratchSpace(spark)) as scratch:
        for stage in intermediate_stages:
            with scratch.step():
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    session = build_session("corpus pipeline")
    with scratch_scope(session):
        shards = run(session, tables).orderBy("shard", "slot")
        shards.write.partitionBy("shard").parquet(output)
