from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, shiftrightunsigned, when, xxhash64

from scholarflow.llm import queries
from scholarflow.llm.ftrl import FEATURE_BITS
from scholarflow.llm.language_id import (
    TEMPERATURES,
    TrainingConfig,
    fit_language_model,
    predict_language,
    tf_idf,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)

SYLLABLES = {
    "aa": "ka lo mi ne su".split(),
    "bb": "sch ung ei ber lo".split(),
    "cc": "да но ми ре".split(),
}
LANGS = {n: list(SYLLABLES)[n % 3] for n in range(150)}
TEXTS = with_edge_case_texts(
    [generate_text(n, 30, SYLLABLES[lang]) for n, lang in LANGS.items()]
)


def reference_feature_counts(text: str) -> Counter[int]:
    padded = f"  {text.lower()}    "
    counts = Counter()
    for start in range(len(padded) - 2):
        ngram_hash = 0
        for character in padded[start : start + 3]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 32 - FEATURE_BITS] += 1
    return counts


def reference_feature_vectors(texts: dict[int, str]) -> dict[int, dict[int, float]]:
    term_freqs = {
        doc_id: reference_feature_counts(text) for doc_id, text in texts.items()
    }
    doc_freqs = Counter(feature for counts in term_freqs.values() for feature in counts)
    idf = {
        feature: 1 + math.log((1 + len(texts)) / (1 + n))
        for feature, n in doc_freqs.items()
    }
    unnormalized = {
        doc_id: {f: (1 + math.log(n)) * idf[f] for f, n in counts.items()}
        for doc_id, counts in term_freqs.items()
    }
    return {
        doc_id: {f: x / math.hypot(*vector.values()) for f, x in vector.items()}
        for doc_id, vector in unnormalized.items()
    }


def reference_ftrl_weight(z: float, n: float, config: TrainingConfig) -> float:
    return -math.copysign(max(abs(z) - config.l1, 0), z) / (
        (config.beta + math.sqrt(n)) / config.alpha + config.l2
    )


def reference_probabilities(
    vector: dict[int, float], weights: dict, temperature: float = 1
) -> list[float]:
    logits = [
        sum(x * weights.get((label, f), 0) for f, x in vector.items()) / temperature
        for label in range(3)
    ]
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def reference_ftrl(
    rows: list[tuple[int, dict[int, float]]], config: TrainingConfig
) -> tuple[dict, dict]:
    z = defaultdict(float)
    n = defaultdict(float)
    weights = {}
    for true_label, vector in rows:
        for label, probability in enumerate(reference_probabilities(vector, weights)):
            for feature, x in vector.items():
                key = (label, feature)
                gradient = (probability - (label == true_label)) * x
                sigma = (
                    math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
                ) / config.alpha
                z[key] += gradient - sigma * weights.get(key, 0)
                n[key] += gradient**2
                weights[key] = reference_ftrl_weight(z[key], n[key], config)
    return z, n


def test_features_single_epoch_weights_and_temperature_match_reference(spark):
    texts = {
        n: generate_text(n, 4, SYLLABLES[LANGS[n if n % 7 else n + 1]]).title() + " 😀"
        for n in range(60)
    }
    docs = documents(spark, texts, LANGS)
    config = TrainingConfig(shards=2, epochs=1, batch_rows=1)
    model = fit_language_model(docs, config)
    vectors = reference_feature_vectors(texts)
    _, rows, features, values = tf_idf(pa.array(texts.values()), model.idf)
    expected_tf_idf = {
        (doc_id, feature): x
        for doc_id, vector in vectors.items()
        for feature, x in vector.items()
    }
    assert dict(zip(zip(rows, features), values)) == pytest.approx(
        expected_tf_idf, rel=1e-5
    )

    sampling_keys = collect_by_id(
        spark.range(60).select(
            "id", shiftrightunsigned(xxhash64("id"), 11).alias("draw")
        ),
        "draw",
    )
    sample = sorted(
        (rank, label, vectors[doc_id])
        for label in range(3)
        for rank, doc_id in enumerate(
            sorted(range(label, 60, 3), key=sampling_keys.get), 1
        )
    )
    shard_states = [
        reference_ftrl(
            [row[1:] for row in sample if row[0] % 5 and row[0] % 2 == shard], config
        )
        for shard in (0, 1)
    ]
    keys = {key for z, _ in shard_states for key in z}
    weights = {
        key: reference_ftrl_weight(
            *(sum(state[i][key] for state in shard_states) / 2 for i in (0, 1)), config
        )
        for key in keys
    }
    fitted_weights = {
        divmod(key, 1 << FEATURE_BITS): weight
        for key, weight in zip(model.keys.tolist(), model.weights)
    }
    assert fitted_weights == pytest.approx(
        {key: weight for key, weight in weights.items() if weight}, abs=1e-4
    )

    def validation_loss(temperature: float) -> float:
        label_smoothing = 1 / (12 + 2)
        validation_rows = [row[1:] for row in sample if row[0] % 5 == 0]
        return -sum(
            ((label == true_label) * (1 - label_smoothing) + label_smoothing / 3)
            * math.log(probability + 1e-300)
            for true_label, vector in validation_rows
            for label, probability in enumerate(
                reference_probabilities(vector, weights, temperature)
            )
        )

    assert model.temperature == min(TEMPERATURES, key=validation_loss)


def test_model_stays_small_and_accurate_with_300_languages(spark):
    letters = "abcdefghijklmnopqrstuvwxyzäöüéñ"
    rng = random.Random(1)
    syllables = [
        ["".join(rng.choices(letters, k=2)) for _ in range(8)] for _ in range(300)
    ]
    texts = {n: generate_text(n, 12, syllables[n % 300]) for n in range(3600)}
    docs = documents(spark, texts, {n: f"l{n % 300}" for n in range(3000)})
    model = fit_language_model(docs)
    predictions = collect_by_id(
        predict_language(docs.filter("doc_id >= 3000"), model), "lang_pred"
    )
    assert (
        np.mean([lang == f"l{doc_id % 300}" for doc_id, lang in predictions.items()])
        > 0.99
    )
    assert model.keys.nbytes + model.weights.nbytes < 4 << 20


def test_pruning_keeps_largest_weights_and_ties_resolve_to_first_language(spark):
    docs = documents(spark, {doc_id: TEXTS[doc_id] for doc_id in LANGS}, LANGS)
    model = fit_language_model(docs, TrainingConfig(max_weights=100))
    assert 50 < len(model.weights) <= 100
    assert collect_by_id(predict_language(docs, model), "lang_pred") == LANGS
    empty_model = replace(model, keys=model.keys[:0], weights=model.weights[:0])
    assert set(
        collect_by_id(
            predict_language(docs, empty_model), "lang_pred", "score"
        ).values()
    ) == {("aa", 1 / 3)}


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.language_id(spark, sample_dir)
        .join(labelled_df.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == labelled_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.03


def test_handles_edge_case_texts_and_l1_increases_sparsity(spark):
    docs = documents(spark, TEXTS, LANGS | {-1: "aa", -2: "bb"})
    model = fit_language_model(docs, TrainingConfig(rows_per_language=40))
    predictions = collect_by_id(predict_language(docs, model), "lang_pred", "score")
    assert predictions.keys() == TEXTS.keys()
    assert {doc_id: predictions[doc_id][0] for doc_id in LANGS} == LANGS
    for doc_id, (lang, score) in predictions.items():
        has_letter = any(character.isalpha() for character in TEXTS[doc_id] or "")
        assert (
            (lang in SYLLABLES and 1 / 3 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )

    sparse_model = fit_language_model(
        docs, TrainingConfig(rows_per_language=40, l1=0.3)
    )
    assert 0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights)


def test_prediction_does_not_truncate_long_text(spark):
    model = fit_language_model(documents(spark, TEXTS, LANGS))
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'][:1])} {generate_text(2, 60_000, SYLLABLES['cc'])}"
    assert collect_by_id(
        predict_language(documents(spark, {1: text}), model), "lang_pred"
    ) == {1: "cc"}


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path
):
    docs = documents(spark, TEXTS, LANGS)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs.write.parquet(str(tmp_path / "one/documents.parquet"))
    relabelled_df = docs.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    relabelled_df.repartition(2).write.parquet(
        str(tmp_path / "other/documents.parquet")
    )
    original_predictions, relabelled_predictions = (
        collect_by_id(
            queries.language_id(spark, str(tmp_path / name)), "lang_pred", "score"
        )
        for name in ("one", "other")
    )
    assert original_predictions == relabelled_predictions


def test_handles_empty_training_set(spark):
    model = fit_language_model(documents(spark, {1: "words"}))
    assert collect_by_id(
        predict_language(documents(spark, {1: "words"}), model), "lang_pred", "score"
    ) == {1: ("und", 0)}
    assert (
        predict_language(
            documents(spark, {}), fit_language_model(documents(spark, {}))
        ).count()
        == 0
    )


def test_trains_on_single_labelled_document(spark):
    docs = documents(spark, {1: "words", 2: "more"}, {1: "aa"})
    assert collect_by_id(
        predict_language(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == {1: ("aa", 1), 2: ("aa", 1)}
