"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and returns rows
of `docs` with their columns unchanged. Only the last stage adds columns. `sf_dir` is the directory containing
`documents.parquet` and `benchmark.parquet`. Every stage returns an empty result for empty input.

When run as a script, it takes that directory and a new output directory for the shards.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from tsquality.llm.decontamination import drop_contaminated
from tsquality.llm.mixing import cyclic_weights, mix_sources
from tsquality.llm.quality import drop_low_quality
from tsquality.llm.queries import WEIGHT_CYCLE, read_corpus_table
from tsquality.llm.sharding import ShardRule, shard_manifest, write_shards
from tsquality.llm.simhash import drop_near_duplicates
from tsquality.session import create_session
from tsquality.workspace import generate_unique_path, scratch_space


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Null is its own group."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated rows keep their id."""
    return mix_sources(docs, cyclic_weights(docs, WEIGHT_CYCLE))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to a shard in the shared directory. Adds or replaces `n_bytes`, `shard_depth` and `shard`."""
    return write_shards(docs, generate_unique_path(spark, "shards"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the sharded rows."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, _run_pre_sharding_stages(spark, sf_dir), sf_dir)


def publish_shards(
    spark: SparkSession, sf_dir: str, output_dir: str, rule: ShardRule = ShardRule()
) -> dict[str, int]:
    """Run the pipeline, write the shards to `output_dir`, and return the shard, row and byte counts.

    `output_dir` must not exist yet. All intermediate tables are cleaned up.
    """
    agg_exprs = (
        "count(*) AS shards",
        "coalesce(sum(shard_rows), 0) AS rows",
        "coalesce(sum(shard_bytes), 0) AS bytes",
    )
    with scratch_space(spark):
        manifest = shard_manifest(
            write_shards(_run_pre_sharding_stages(spark, sf_dir), output_dir, rule)
        )
        return manifest.selectExpr(*agg_exprs).first().asDict()


def _run_pre_sharding_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages except the last, materializing each result as Parquet for the next stage to read.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage_dir = generate_unique_path(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.schema(docs.schema).parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the result")
    parser.add_argument(
        "--shard-bytes",
        type=int,
        default=ShardRule.max_bytes,
        help="the most bytes in a shard",
    )
    args = parser.parse_args()
    rule = ShardRule(args.shard_bytes)
    print(
        json.dumps(
            publish_shards(
                create_session("corpus-pipeline"), args.corpus, args.shards, rule
            )
        )
    )


if __name__ == "__main__":
    main()
