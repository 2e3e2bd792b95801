"""Document-level language identification with a byte-level convolutional network."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsquality.llm.byte_network import PADDING, ByteNetwork
from tsquality.llm.documents import AliasedTable, uniform
from tsquality.operators.joins import Lookup

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Number of texts to split into windows at a time.
_INFERENCE_BATCH_SIZE = 128


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training hyperparameters. Training uses at most `training_windows` windows of `window_bytes`."""

    window_bytes: int = 128
    dimensions: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    training_windows: int = 40_000
    steps: int = 600
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.widths
            or not 0 < min(self.widths) <= max(self.widths) <= self.window_bytes
        ):
            raise ValueError("the filters' widths must be from 1 to window_bytes")


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels, `languages`."""

    languages: tuple[str, ...]
    network: ByteNetwork
    settings: LanguageSettings

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by letter byte count.

        Windows overlap so that every filter covers every position. Each text is left-padded by the
        overlap, so the previous text's last window extends only into padding.
        """
        overlap = max(self.settings.widths) - 1
        stride = self.settings.window_bytes - overlap
        overlap_padding = PADDING * overlap
        padded_texts = [overlap_padding + _lowercase_utf8(text) for text in texts]
        window_counts = np.array(
            [max(1, math.ceil(len(padded) / stride)) for padded in padded_texts]
        )
        buffer = (
            b"".join(
                padded.ljust(count * stride, PADDING)
                for padded, count in zip(padded_texts, window_counts)
            )
            + overlap_padding
        )
        windows = sliding_window_view(
            np.frombuffer(buffer, np.uint8), self.settings.window_bytes
        )[::stride]
        letter_counts = np.count_nonzero(
            (windows >= 0x80) | ((windows >= ord("a")) & (windows <= ord("z"))), axis=1
        )
        scores = np.add.reduceat(
            self.network.predict(windows) * letter_counts[:, None],
            np.cumsum(window_counts) - window_counts,
        )
        return scores / np.maximum(scores.sum(axis=1, keepdims=True), 1e-9)


def train_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns.

    Spark draws a seeded sample of windows from anywhere in the texts, with an equal quota per
    language, and the network is fitted to it. Training is deterministic regardless of row order.
    Rows with a null language or no letters are skipped. Duplicate texts yield identical windows,
    which are deduplicated. If there is no training data, the model has no languages.
    """
    sample = _sample_training_windows(labelled_docs, settings).collect()
    languages, labels = np.unique(
        np.array([row.lang for row in sample], dtype=object), return_inverse=True
    )
    rng = np.random.default_rng(settings.seed)
    network = ByteNetwork.untrained(
        len(languages),
        settings.dimensions,
        settings.widths,
        settings.filters_per_width,
        rng,
    )
    if sample:
        length = settings.window_bytes
        buffer = b"".join(
            _lowercase_utf8(row.window)[:length].ljust(length, PADDING)
            for row in sample
        )
        network.train(
            np.frombuffer(buffer, np.uint8).reshape(-1, length),
            labels,
            settings.steps,
            rng,
        )
    return LanguageModel(tuple(languages), network, settings)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score` to `docs`, predicted from the full `text` alone.

    Existing columns with these names are replaced, others pass through, and there is no shuffle.
    Text that is null or has no letters gets "und" and 0, as does all text if the model has no
    languages. Ties go to the language whose name sorts first. Duplicate rows each get a prediction,
    and empty input returns no rows.
    """
    aliased = AliasedTable.of(docs, "text")

    def predict(texts: pa.Array) -> pa.Array:
        batches = batched(
            (text.as_py() or b"" for text in texts), _INFERENCE_BATCH_SIZE
        )
        probabilities = np.vstack([model.probabilities(batch) for batch in batches])
        top_languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_languages, probabilities.max(axis=1).round(4)], ["lang_pred", "score"]
        )

    result = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model.languages:
        prediction = F.arrow_udf(predict, "lang_pred string, score double")(
            F.col("text").cast("binary")
        )
        result = F.when(F.col("text").rlike(_LETTER), prediction).otherwise(result)
    return aliased.restore(
        aliased.rows.withColumn("result", result).select("*", "result.*"),
        "lang_pred",
        "score",
    )


def _lowercase_utf8(data: bytes) -> bytes:
    return data.decode(errors="ignore").lower().encode()


def _sample_training_windows(
    labelled_docs: DataFrame, settings: LanguageSettings
) -> DataFrame:
    """Sample (`lang`, `window`) rows, stratified by language.

    If a language has more texts than its quota, only a subset of them contribute a window.
    """
    texts = labelled_docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    language_counts = Lookup.of(
        texts.groupBy("lang").count(), ["lang"], languages="greatest(1, count(*))"
    )
    quota = settings.training_windows / language_counts.metrics["languages"]
    length = settings.window_bytes
    num_draws = F.least(
        F.floor(quota / F.col("count") + uniform(F.col("hash"))),
        F.ceil(F.length("data") / length),
    )
    start_sql = f"1 + int(pmod(priority, greatest(1, length(data) - {length} + 1)))"
    return (
        language_counts.join(texts.where(F.col("text").rlike(_LETTER)))
        .selectExpr(
            "lang",
            "count",
            "binary(' ' || text) AS data",
            f"xxhash64({settings.seed}, text) AS hash",
        )
        .withColumn("draws", num_draws)
        .withColumn(
            "draw", F.expr("explode(CASE WHEN draws > 0 THEN sequence(1, draws) END)")
        )
        .withColumn("priority", F.xxhash64("hash", "draw"))
        .groupBy("lang", F.expr(f"substring(data, {start_sql}, {length}) AS window"))
        .agg(F.expr("min(priority) AS priority"))
        .orderBy("priority", "lang", "window")
        .limit(settings.training_windows)
    )
