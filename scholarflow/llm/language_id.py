"""Identify languages with sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded sample with
:mod:`scholarflow.llm.ftrl`, whose elastic-net penalty leaves most of them at exactly zero. Each epoch trains several
shards in parallel. The executors average the shard states, and only entries with a non-zero weight are collected to the
driver. Part of the sample is held out for temperature scaling, which calibrates the predicted probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    get,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from scholarflow.llm import corpus, ftrl
from scholarflow.llm.batches import limit_batch_size, flatten_bytes, run_start_mask
from scholarflow.llm.ftrl import (
    FEATURE_BITS,
    N_FEATURES,
    FtrlParams,
    FtrlLearner,
    FtrlState,
    SparseVectors,
    softmax,
)
from scholarflow.scratch import job_steps
from scholarflow.tasks import Columns, map_batches

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
TEMPERATURES = np.geomspace(0.02, 50, 161)

_CALIBRATION_INTERVAL = 5
_CODE_POINTS_PER_PASS = 1 << 18
_ENTRIES_PER_BATCH = 1 << 18


@dataclass(frozen=True, kw_only=True)
class TrainingConfig(FtrlParams):
    """Training hyperparameters. At most ``rows_per_language`` documents per language are sampled, by id hash."""

    rows_per_language: int = 2500
    shards: int = 6
    epochs: int = 3
    batch_rows: int = 16


@dataclass(frozen=True)
class LanguageModel:
    """A sparse model: non-zero ``weights`` indexed by sorted ``keys`` that encode a language index and a feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of uncalibrated scores per text."""
        return ftrl.logits(
            tf_idf(texts, self.idf), self.keys, self.weights, len(self.languages)
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier for any number of languages on the full ``text`` and ``lang`` of the labelled documents.

    Documents with a null ``lang`` are ignored, and null text is treated as empty. The model is independent of input
    partitioning; sampling breaks hash ties by the lowest id. If no document is labelled, the model has no
    languages. See :mod:`scholarflow.llm.corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    labelled = corpus.texts(docs, col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    lang_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    idf = _inverse_document_frequencies(labelled, sum(lang_counts.values()))
    state = FtrlState()
    if not lang_counts:
        return LanguageModel((), idf, state.keys, state.z)
    with job_steps(docs.sparkSession, "language-id") as steps:
        sample = steps.store(
            _sample_per_language(labelled, lang_counts, config.rows_per_language)
        )
        is_holdout = col("place") % _CALIBRATION_INTERVAL == 0
        for epoch in range(config.epochs):
            state = _train_epoch(
                sample.filter(~is_holdout), len(lang_counts), idf, state, config, epoch
            )
        model = LanguageModel(
            tuple(lang_counts), idf, state.keys, config.weights(state.z, state.n)
        )
        return replace(
            model, temperature=_fit_temperature(sample.filter(is_holdout), model)
        )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` per document, using only its full text; ``score`` is a probability.

    Text that is null, empty or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Ties are broken alphabetically by language. Empty input returns no rows. See
    :mod:`scholarflow.llm.corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = broadcast_model.value
        labels = pa.array([UNDETERMINED, *local_model.languages])
        for batch in _split_batches(batches):
            probs = np.zeros((len(batch), len(labels)))
            if local_model.languages:
                has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
                    zero_copy_only=False
                )
                probs[:, 1:] = (
                    softmax(local_model.logits(batch["text"]) / local_model.temperature)
                    * has_letter[:, None]
                )
            yield {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(probs.argmax(1)),
                "score": probs.max(1),
            }

    return map_batches(
        corpus.texts(docs), predict, "doc_id long, lang_pred string, score double"
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Return an L2-normalized vector of hashed n-grams per text, weighted by ``(1 + log(count)) * idf``."""
    n_rows, rows, features, counts = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return SparseVectors(
        n_rows,
        rows,
        features,
        values / np.sqrt(np.bincount(rows, values * values))[rows],
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    return limit_batch_size(batches, max_bytes=1 << 17, max_rows=max_rows)


def _term_counts(texts: pa.Array) -> SparseVectors:
    """Count the hashed code point n-grams in each lower-cased text."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
        pc.utf8_length(padded).to_numpy(),
    )
    # Every text starts with spaces, so a text's trailing n-grams do not depend on the next text in the batch.
    code_points = np.append(code_points, np.full(MAX_NGRAM_LENGTH - 1, 0x20, np.uint32))
    keys, counts = _count_ngrams(code_points, row_bits[:_CODE_POINTS_PER_PASS])
    for start in range(_CODE_POINTS_PER_PASS, len(row_bits), _CODE_POINTS_PER_PASS):
        chunk_keys, chunk_counts = _count_ngrams(
            code_points[start:], row_bits[start : start + _CODE_POINTS_PER_PASS]
        )
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    return SparseVectors(
        len(texts), keys >> FEATURE_BITS, keys & N_FEATURES - 1, counts
    )


def _count_ngrams(
    code_points: np.ndarray, row_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams starting at the first ``len(row_bits)`` code points, keyed by ``row_bits | feature``."""
    keys = np.empty((MAX_NGRAM_LENGTH, len(row_bits)), np.uint32)
    hashes = np.zeros(len(row_bits), np.uint32)
    for offset, ngram_keys in enumerate(keys):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + len(row_bits)]
        hashes *= np.uint32(0x9E3779B1)
        np.bitwise_or(hashes >> 32 - FEATURE_BITS, row_bits, out=ngram_keys)
    keys = keys.ravel()
    keys.sort()
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts].astype(np.int64), np.diff(starts, append=len(keys))


def _inverse_document_frequencies(docs: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for batch in _split_batches(batches):
            np.add.at(doc_freqs, _term_counts(batch["text"]).features, 1)
        yield {"feature": np.flatnonzero(doc_freqs), "n_docs": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        docs.select("text"), count_doc_freqs, "feature int, n_docs long"
    )
    features, totals = partial_counts.groupBy("feature").sum("n_docs").toArrow().columns
    doc_freqs = np.bincount(features.to_numpy(), totals.to_numpy(), N_FEATURES)
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Return ``(label, place, text)`` for the ``limit`` documents with the lowest id hashes in each language."""
    unit_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    label = (array_position(lit(list(counts)), col("lang")) - 1).cast("int")
    # Prefilter to slightly more rows than the limit, so the window partitions below stay small.
    candidates = labelled.filter(
        unit_hash
        < get(lit([(1.25 * limit + 50) / n_docs for n_docs in counts.values()]), label)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(unit_hash, "doc_id"))
    return candidates.select(label.alias("label"), rank.alias("place"), "text").filter(
        col("place") <= limit
    )


def _train_epoch(
    sample: DataFrame,
    n_languages: int,
    idf: np.ndarray,
    state: FtrlState,
    config: TrainingConfig,
    epoch: int,
) -> FtrlState:
    """Run FTRL on each shard from the same initial state and average the resulting states."""
    broadcast_inputs = sample.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_idf, initial_state = broadcast_inputs.value
        learner, (keys, z, n) = (
            FtrlLearner(config, n_languages, initial_state),
            FtrlState(),
        )
        for batch in _split_batches(batches, config.batch_rows):
            learner.learn(tf_idf(batch["text"], local_idf), batch["label"].to_numpy())
            keys, z, n = learner.state
        for start in range(0, len(keys), _ENTRIES_PER_BATCH):
            chunk = slice(start, start + _ENTRIES_PER_BATCH)
            yield {"key": keys[chunk], "z": z[chunk], "n": n[chunk]}

    shard = ((col("place") + epoch * col("label")) % config.shards).cast("int")
    n_nonempty_shards = sample.select(shard).distinct().count()
    shards = sample.repartitionById(config.shards, shard).sortWithinPartitions(
        "place", "label"
    )
    means = [
        (F.sum(name) / n_nonempty_shards).cast("float").alias(name)
        for name in ("z", "n")
    ]
    averaged = (
        map_batches(shards, train_shard, "key long, z float, n float")
        .groupBy("key")
        .agg(*means)
    )
    with job_steps(sample.sparkSession, "epoch") as steps:
        nonzero_entries = steps.store(averaged.filter(F.abs("z") > config.l1))
        entries = (
            _prune_entries(nonzero_entries, config.max_weights).toArrow().sort_by("key")
        )
    broadcast_inputs.destroy()
    return FtrlState(*(column.to_numpy() for column in entries.columns))


def _prune_entries(entries: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` entries, dropping those with the smallest ``abs(z)`` by histogram bucket if needed."""
    bucket = floor(16 * log2(F.abs("z")))
    histogram = sorted(entries.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, totals)
            if total > limit
        ),
        None,
    )
    return entries if cutoff is None else entries.filter(bucket > cutoff)


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss. Label smoothing stops perfect accuracy from driving it to 0."""
    if not (n_rows := holdout.count()):
        return 1.0
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(model)
    smoothing = 1 / (n_rows + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        losses = np.zeros(len(TEMPERATURES))
        for batch in _split_batches(batches):
            logits = broadcast_model.value.logits(batch["text"])
            logits -= logits.max(axis=1, keepdims=True)
            label_logits = logits[np.arange(len(batch)), batch["label"].to_numpy()]
            target_sum = (
                (1 - smoothing) * label_logits + smoothing * logits.mean(axis=1)
            ).sum()
            losses += [
                np.log(np.exp(logits / t).sum(axis=1)).sum() - target_sum / t
                for t in TEMPERATURES
            ]
        yield {"temperature": TEMPERATURES, "loss": losses}

    partial_losses = map_batches(
        holdout, compute_losses, "temperature double, loss double"
    )
    losses = partial_losses.groupBy("temperature").sum("loss").collect()
    broadcast_model.destroy()
    return min((loss, temperature) for temperature, loss in losses)[1]
