"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tsquality.functions.names import as_aliased_columns
from tsquality.llm.documents import AliasedTable, apply_text_udf
from tsquality.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

_SYMBOLS = b"#*$%&|<>"

# Features for outlier detection. Proportions use the arcsine square root transform to stabilize variance.
# Each is scaled by a tolerance: a difference too small to indicate quality, even in a very uniform source.
_FEATURES = {
    "word_length": "ln(word_chars / n_words) / 0.1",
    "symbols": "asin(sqrt(n_symbols / word_chars)) / 0.05",
    "non_letters": "asin(sqrt(1 - n_letters / word_chars)) / 0.1",
    "capitals": "asin(sqrt(n_capitals / word_chars)) / 0.1",
    "duplicate_lines": "asin(sqrt(n_dup_lines / n_lines)) / 0.2",
    "repeated_words": "asin(sqrt(n_repeat_words / n_words)) / 0.2",
}


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for the base rules and for the outlier test applied to documents that pass them.

    Each model is fitted on the most central `support` fraction of its documents and requires at least
    `least_documents` distinct ones. The distance threshold covers `confidence` of a normal distribution.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    support: float = 0.75
    confidence: float = 0.9999
    least_documents: int = 30

    def __post_init__(self) -> None:
        if (
            self.least_words < 1
            or not 0.5 <= self.support < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "least_words must be positive, support from 0.5 to below 1, confidence between 0 and 1"
            )


def evaluate_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `distance` and `kept` for each row of `docs`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_symbols` counts the characters #*$%&|<>. `n_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by repeated trigrams.

    Documents with too few words or too many repeated words fail the base rules and have a null
    distance. The rest are used to fit a robust mean and covariance per `lang` and `source`, and
    are kept unless their Mahalanobis `distance` exceeds the threshold. A group with too few
    documents falls back to the model for its language, then to the corpus-wide model.

    Null or empty text has zero counts and fails. A null language or source forms its own group.
    Texts are deduplicated before fitting so duplicates cannot bias a model. Each row is scored only on
    its text, language and source, regardless of ID or other columns. Empty input produces empty output.
    """
    evaluated = _apply_quality_rules(
        docs.select("doc_id", *as_aliased_columns(_metric_columns())), rule
    )
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept")


def drop_low_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Rows are materialized with their counts, not shuffled."""
    aliased = AliasedTable.of(docs, **_metric_columns())
    return aliased.restore(_apply_quality_rules(aliased.rows, rule).where("kept"))


def _metric_columns() -> dict[str, Column]:
    counts = apply_text_udf(
        _compute_text_counts,
        StructType([StructField(name, LongType()) for name in COUNT_COLUMNS]),
    )
    return {
        "origin": F.struct("lang", "source"),
        "text_hash": F.xxhash64("text"),
        "counts": counts,
    }


def _compute_text_counts(data: bytes) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    characters = np.frombuffer(data.decode(errors="replace").encode("utf-32-le"), "<U1")
    whitespace_count = len(data) - sum(map(len, words))
    return (
        len(words),
        len(characters) - whitespace_count,
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        np.count_nonzero(np.strings.isalpha(characters)),
        np.count_nonzero(np.strings.isupper(characters)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeat_counts = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) - 1
    )
    return np.count_nonzero(np.convolve(repeat_counts, (1, 1, 1)))


def _apply_quality_rules(df: DataFrame, rule: QualityRule) -> DataFrame:
    """Apply the base rules and outlier test. `df` must include `_metric_columns`, which are materialized once and reused."""
    base_failure_sql = f"n_words < {rule.least_words} OR 100 * n_repeat_words > {rule.most_repeated_percent} * n_words"
    features = (
        materialize(df.select("*", "counts.*").drop("counts"))
        .withColumn("base_failed", F.expr(base_failure_sql))
        .selectExpr(
            "*",
            *(
                f"CASE WHEN NOT base_failed THEN {sql} END AS {name}"
                for name, sql in _FEATURES.items()
            ),
        )
    )
    max_distance = chi_square_quantile(rule.confidence, len(_FEATURES)) ** 0.5
    return (
        _fit_outlier_models(features.where("NOT base_failed"), rule)
        .join(features, "left")
        .withColumn("distance", F.sqrt(squared_distance(list(_FEATURES))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )


def _fit_outlier_models(features: DataFrame, rule: QualityRule) -> Lookup:
    """Fit MCD models at each grouping level and map each `origin` to the most specific one with enough documents."""
    deduplicated = materialize(
        features.select("origin", "text_hash", *_FEATURES).distinct().drop("text_hash")
    )
    models = fit_mcd(
        deduplicated.withColumn("group", _explode_group_levels()),
        list(_FEATURES),
        rule.support,
    )
    eligible_models = Lookup.of(
        models.where(f"n_points >= {rule.least_documents} OR group.level = 0"),
        ["group"],
    )
    candidates = eligible_models.join(
        deduplicated.select("origin")
        .distinct()
        .withColumn("group", _explode_group_levels())
    )
    most_specific_model = F.max_by(
        F.struct(*models.drop("group").columns), "group.level"
    )
    return Lookup.of(
        candidates.groupBy("origin")
        .agg(most_specific_model.alias("model"))
        .select("origin", "model.*"),
        ["origin"],
    )


def _explode_group_levels() -> Column:
    """Explode each row into three grouping levels: corpus (0), language (1), and language and source (2)."""
    group_structs = (
        f"named_struct('level', {level}, 'lang', if({level} > 0, origin.lang, NULL),"
        f" 'source', if({level} > 1, origin.source, NULL))"
        for level in range(3)
    )
    return F.expr(f"explode(array({', '.join(group_structs)}))")
