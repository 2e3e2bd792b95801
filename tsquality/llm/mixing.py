"""Mix sources to target weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.functions.names import as_aliased_columns
from tsquality.llm.documents import AliasedTable, seeded_hash
from tsquality.operators.joins import Lookup
from tsquality.operators.numbering import numbered
from tsquality.workspace import checkpoint_with, materialize

_WORD = r"[^\x20\x09-\x0D]+"

# Each document has a 32-bit sampling hash (`draw`). Per-source cutoffs come from a two-pass radix search with these bit widths.
_DIGIT_BITS = (12, 20)
_DRAW_BITS = sum(_DIGIT_BITS)


@dataclass(frozen=True)
class MixRule:
    """Mixing settings: target `total` times the corpus word count, with at most `max_epochs` epochs of any source."""

    total: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total < 0 or self.max_epochs <= 0:
            raise ValueError(
                "total must not be negative, and max_epochs must be positive"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` has the columns `source` and `weight`. The word budget is allocated to sources by weight.
    Each source is capped at `max_epochs`, and any excess is redistributed until no source exceeds its
    cap. If every source is capped, the mix is smaller than requested. A source with 2.4 epochs
    contributes every document twice, plus a seeded sample of documents covering 0.4 of its words.
    Each source therefore meets its target to within half a document.

    Returns one row per row of `docs`: `doc_id`, `source`, `size` (word count), the per-source
    `source_size` and `target`, `copies`, and `taken` (size times copies). Other columns are ignored.

    Null or empty text has size 0, and a null source forms its own group. Sources with no words or no
    positive weight contribute nothing. Multiple weights for a source are summed. Rows with the same
    ID and text are all counted, but are sampled as a unit. Empty input produces empty output.
    """
    word_counts = _count_document_words(docs, rule)
    return _with_copy_counts(
        word_counts, _compute_quotas(word_counts, weights, rule)
    ).selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated according to its copy count from `plan_mix`."""
    aliased = AliasedTable.of(docs, **_sampling_columns(rule))
    planned = _with_copy_counts(
        aliased.rows, _compute_quotas(_count_document_words(docs, rule), weights, rule)
    )
    return aliased.restore(
        planned.withColumn("copy", F.expr("explode(array_repeat(true, copies))"))
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources of `docs`, sorted by code point with nulls last."""
    sources = numbered(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "place"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _sampling_columns(rule: MixRule) -> dict[str, Column]:
    """Return a null-safe source join key (`origin`) and a seeded sampling hash (`draw`)."""
    return {
        "origin": F.struct("source"),
        "draw": F.shiftrightunsigned(seeded_hash(rule.seed), 64 - _DRAW_BITS),
    }


def _count_document_words(docs: DataFrame, rule: MixRule) -> DataFrame:
    """Count words once and materialize them in a narrow table that all later aggregations use."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return materialize(
        docs.select(
            "doc_id",
            *as_aliased_columns(_sampling_columns(rule)),
            word_count.alias("size"),
        )
    )


def _compute_quotas(
    word_counts: DataFrame, weights: DataFrame, rule: MixRule
) -> Lookup:
    """Compute each source's number of full epochs (`whole`) and the sampling `cutoff` for its partial epoch."""
    targets = _compute_target_sizes(word_counts, weights, rule).withColumn(
        "whole", F.expr("int(target / greatest(source_size, 1))")
    )
    cutoffs = _compute_sampling_cutoffs(
        word_counts,
        targets.selectExpr("origin", "target - whole * source_size AS wanted"),
    )
    return Lookup.of(targets.join(cutoffs, "origin", "left"), ["origin"])


def _with_copy_counts(df: DataFrame, quotas: Lookup) -> DataFrame:
    return quotas.join(df).withColumn(
        "copies", F.expr("whole + if(draw < cutoff, 1, 0)")
    )


def _compute_target_sizes(
    word_counts: DataFrame, weights: DataFrame, rule: MixRule
) -> DataFrame:
    valid_weights = weights.where("weight > 0 AND weight < double('infinity')")
    source_weights = valid_weights.groupBy(F.struct("source").alias("origin")).agg(
        F.expr("sum(double(weight)) AS weight")
    )
    sources, corpus_stats = checkpoint_with(
        word_counts.groupBy("origin")
        .agg(F.expr("sum(size) AS source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("cap", F.col("source_size") * float(rule.max_epochs)),
        size="coalesce(sum(source_size), 0)",
    )
    level = _solve_water_filling(
        sources.where("weight IS NOT NULL"), rule.total * corpus_stats["size"]
    )
    target = F.least("cap", F.coalesce("weight", F.lit(0.0)) * level)
    return sources.select("origin", "source_size", target.alias("target"))


def _solve_water_filling(sources: DataFrame, word_budget: float) -> float:
    """Find the level (words per unit of weight) that allocates `word_budget`, limiting each source to its `cap`."""
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            return level
        level = max(level, (word_budget - (capped_words or 0.0)) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(
    word_counts: DataFrame, sample_targets: DataFrame
) -> DataFrame:
    """Find the per-source hash `cutoff` whose sample is closest to the target word count (`wanted`).

    Each pass buckets word counts by the next bits of the hash and keeps the bucket where the cumulative
    sum crosses the target. Window functions thus run over a bounded number of buckets, never over documents.
    """
    search_state = sample_targets.where("wanted > 0").withColumn(
        "cell", F.lit(0).cast("long")
    )
    shift = _DRAW_BITS
    preceding_words = F.sum("size").over(
        Window.partitionBy("origin").orderBy("cell")
    ) - F.col("size")
    for bits in _DIGIT_BITS:
        active_buckets = Lookup.of(
            search_state.select("origin", "cell", "wanted"), ["origin", "cell"]
        )
        candidate_docs = active_buckets.join(
            word_counts.withColumn("cell", F.shiftright("draw", shift))
        )
        shift -= bits
        search_state = (
            candidate_docs.groupBy(
                "origin", "wanted", F.shiftright("draw", shift).alias("cell")
            )
            .agg(F.expr("sum(size) AS size"))
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .where("0 <= wanted AND wanted < size")
        )
    return search_state.selectExpr(
        "origin", "cell + if(2 * wanted >= size, 1, 0) AS cutoff"
    )
