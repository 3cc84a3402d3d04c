"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence containing cues is toxic with probability ``sigmoid(bias + sum of cue weights)``, and a document is
clean only if all its sentences are (noisy-OR). An unambiguous insult therefore counts equally in long and short
texts, and the same model identifies the offending sentence. Cues are word and stem features selected using the
labels. An ambiguous cue is likely to appear in any long text, so each cue also has a learned length *discount*.
A document-level *leak* term accounts for toxicity that no cue explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr

from quaywatch.llm.arrays import (
    distinct,
    flatten_bytes,
    find_run_bounds,
    mix_hash64,
    to_list_array,
)
from quaywatch.llm.batches import Columns, map_batches, with_batch_column
from quaywatch.llm.corpus import (
    bounded_sample,
    deduplicate_by_key,
    text_as_utf8,
    join_texts,
)
from quaywatch.llm.scratch import ScratchTables
from quaywatch.llm.shingles import SHINGLE_WORDS, shingle_sets
from quaywatch.llm.words import Sentences, split_sentences
from quaywatch.operators.pings import first_per_group

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5

# Upper bounds on the number of labelled training documents and the number of cues in the model.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_CUES = 20_000

STEM_LENGTHS = (3, 4, 5, 6, 7)

# A cue must be this many times as frequent in toxic text as in clean text, and pass a likelihood-ratio test.
MIN_LIFT = 4.0
MIN_EVIDENCE = 6.0

# Class weight for toxic documents, which are the minority class.
TOXIC_WEIGHT = 3.0

_L1_PENALTY = 3.0
_PENALTY_EVIDENCE_SCALE = 15.0
_DISCOUNT_PENALTY = 0.3
_TRAINING_STEPS = 500
_LEARNING_RATE = 0.25
_BIAS = -10.0
_SHORT_TEXT_WORDS = 50

_PREDICTION_SCHEMA = "score DOUBLE, offending ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE, sentence: STRING>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A (weight, discount) pair per cue, and the logit for texts without cues. ``stem*`` cues match by prefix."""

    cues: dict[str, tuple[float, float]]
    leak: float = _BIAS

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        schema = (
            "cues MAP<STRING, STRUCT<weight: DOUBLE, discount: DOUBLE>>, leak DOUBLE"
        )
        spark.createDataFrame([(self.cues, self.leak)], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read a saved model."""
        return cls(**spark.read.parquet(path).first().asDict())


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) using the full text of up to ``max_documents`` documents.

    Deduplication, word counting and cue selection run in Spark; only cue occurrences are collected to the driver.
    Null labels and ids are ignored, and conflicting labels resolve to toxic. If either class is
    missing, the model has no cues and classifies nothing as toxic.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(expr("max(boolean(toxic)) AS toxic")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        sampled_labels = scratch.store(
            bounded_sample(scratch.store(doc_labels), "doc_id", max_documents)
        )
        labelled_docs = join_texts(
            sampled_labels, deduplicate_by_key(docs.select("doc_id", "text"))
        )
        sample = scratch.store(
            _deduplicate_by_min_hash(labelled_docs.withColumn("text", text_as_utf8()))
        )
        cues = _select_cues(sample, max_cues)
        if not cues:
            return ToxicityModel({})
        schema = "toxic BOOLEAN, length DOUBLE, hits ARRAY<STRUCT<sentence: BIGINT, cue: BIGINT>>"
        bags = map_batches(
            sample, partial(_build_bags, cues=pa.array(list(cues))), schema
        ).toArrow()
    return _fit(bags, cues)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add the full-text ``score``, ``predicted`` (1 if at least ``threshold``) and the ``offending`` sentences.

    Each offending entry has ``start`` and ``end`` byte offsets, its own ``score`` and the ``sentence``. Null or
    empty texts get the model's leak probability. All rows are preserved, including duplicates, and existing
    columns with the three output names are overwritten. No shuffle is required.
    """
    scored_docs = with_batch_column(
        docs,
        "score",
        _PREDICTION_SCHEMA,
        partial(_score_texts, model=model),
        text_as_utf8(text),
    )
    prediction = col("score")
    return scored_docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= threshold).cast("int"),
            "offending": prediction["offending"],
        }
    )


def _deduplicate_by_min_hash(labelled_docs: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash, so a heavily duplicated toxic text does not turn all its words into cues."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        hashes = (
            mix_hash64(tokens.view(np.uint64)).view(np.int64)
            for tokens in shingle_sets(texts, SHINGLE_WORDS)
        )
        return pa.array(
            [doc_hashes.min() if len(doc_hashes) else 0 for doc_hashes in hashes],
            pa.int64(),
        )

    hashed_docs = with_batch_column(
        labelled_docs, "least_hash", "BIGINT", compute_min_hashes, col("text")
    )
    return first_per_group(hashed_docs, ["least_hash", "toxic"], asc("doc_id")).select(
        "toxic", "text"
    )


def _select_cues(sample: DataFrame, max_cues: int) -> dict[str, float]:
    """Return candidate cues and their evidence (G-statistic), in descending order of evidence and then length.

    Under the null hypothesis, a rare word occurs in toxic documents in proportion to their share of the text.
    """
    (toxic_share,) = sample.selectExpr(
        "try_divide(sum(if(toxic, octet_length(text), 0)), sum(octet_length(text)))"
    ).first()
    if not toxic_share or toxic_share == 1:
        return {}
    evidence = (
        f"2 * (toxic * ln(toxic / (toxic + clean) / {toxic_share}D)"
        f" + coalesce(clean * ln(clean / (toxic + clean) / {1 - toxic_share}D), 0))"
    )
    cues = (
        map_batches(sample, _count_forms, "form STRING, toxic BIGINT, clean BIGINT")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            f"toxic > 1 AND toxic / {toxic_share}D >= {MIN_LIFT} * clean / {1 - toxic_share}D AND {evidence} >= {MIN_EVIDENCE}"
        )
        .selectExpr("form", f"{evidence} AS evidence")
        .orderBy(desc("evidence"), F.length("form").desc(), "form")
        .limit(max_cues)
    )
    return dict(cues.collect())


def _expand_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words plus one array of stems per stem length, with nulls where a word is too short."""
    words = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
        for length in STEM_LENGTHS
    )
    return [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _count_forms(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the toxic and clean document frequencies of each word form."""
    words = split_sentences(batch["text"]).words
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    rows = words.rows()
    for forms in _expand_word_forms(words.vocabulary):
        encoded = forms.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[words.codes].astype(np.int64)
        pairs = distinct((rows << 32 | codes)[codes >= 0])
        counts = np.bincount(
            2 * (pairs & 0xFFFFFFFF) + is_toxic[pairs >> 32],
            minlength=2 * len(encoded.dictionary),
        )
        yield encoded.dictionary, counts[1::2], counts[::2]


def _find_cue_hits(
    sentences: Sentences, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, cue index) matches in sorted order, as two parallel arrays."""
    words = sentences.words
    vocab_cue_ids = np.column_stack(
        [
            pc.index_in(forms, cues).fill_null(-1)
            for forms in _expand_word_forms(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((vocab_cue_ids >= 0).any(axis=1)[words.codes])
    sentence_ids = sentences.offsets.searchsorted(positions, "right") - 1
    cue_ids = vocab_cue_ids[words.codes[positions]]
    return np.divmod(
        distinct((sentence_ids[:, None] << 32 | cue_ids)[cue_ids >= 0]), 1 << 32
    )


def _build_bags(batch: pa.RecordBatch, cues: pa.Array) -> Iterator[Columns]:
    sentences = split_sentences(batch["text"])
    sentence_ids, cue_ids = _find_cue_hits(sentences, cues)
    offsets = sentences.rows[sentence_ids].searchsorted(np.arange(batch.num_rows + 1))
    hits = to_list_array(
        pa.StructArray.from_arrays([sentence_ids, cue_ids], ["sentence", "cue"]),
        offsets,
    )
    yield batch["toxic"], _log_lengths(sentences), hits


def _fit(bags: pa.Table, cues: dict[str, float]) -> ToxicityModel:
    """Maximise the noisy-OR likelihood with the Adam optimiser.

    A document's *hazard*, ``-log P(clean)``, is the sum of its sentence hazards. Weights and discounts
    are constrained to be non-negative, and a concave penalty prunes redundant cues.
    """
    is_toxic = bags["toxic"].to_numpy()
    hits = bags["hits"].combine_chunks()
    hit_bags, hit_cues = (
        hits.value_parent_indices().to_numpy(),
        hits.flatten().field("cue").to_numpy(),
    )
    bounds = find_run_bounds(hit_bags, hits.flatten().field("sentence").to_numpy())
    hit_sentences, sentence_bags = (
        np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)),
        hit_bags[bounds[:-1]],
    )
    is_distinct = _mark_distinct_cues(hit_cues, hit_sentences, len(cues))
    hit_bags, hit_sentences, hit_cues = (
        values[is_distinct[hit_cues]] for values in (hit_bags, hit_sentences, hit_cues)
    )
    hit_lengths = bags["length"].to_numpy()[hit_bags]

    penalties = np.array([_penalty(cue, cues) for cue in cues])
    parameters = np.concatenate((2.0 * is_distinct, np.zeros(len(cues)), [-3.0]))
    weights, discounts, leak = np.split(parameters, [len(cues), -1])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        logits = _BIAS + np.bincount(
            hit_sentences, weights[hit_cues] - discounts[hit_cues] * hit_lengths
        )
        hazards = _softplus(leak) + np.bincount(
            sentence_bags, _softplus(logits), len(is_toxic)
        )
        hazard_grad = np.where(
            is_toxic, TOXIC_WEIGHT * np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        hit_grad = (hazard_grad[sentence_bags] * _sigmoid(logits))[hit_sentences]
        gradient = np.concatenate(
            (
                penalties / (1 + weights) + np.bincount(hit_cues, hit_grad, len(cues)),
                _DISCOUNT_PENALTY
                - np.bincount(hit_cues, hit_grad * hit_lengths, len(cues)),
                (hazard_grad.sum() + 1) * _sigmoid(leak) - 1,
            )
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        parameters -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.01)
        )
        parameters[:-1].clip(0, out=parameters[:-1])
    fitted = zip(cues, weights.tolist(), discounts.tolist())
    return ToxicityModel(
        {cue: (weight, discount) for cue, weight, discount in fitted if weight > 0},
        leak.item(),
    )


def _penalty(cue: str, evidence: dict[str, float]) -> float:
    """Return a cue's penalty against overfitting, which decays with evidence unless one of its stems has more."""
    if any(
        evidence.get(f"{cue[:length]}*", 0) > evidence[cue] for length in STEM_LENGTHS
    ):
        return _L1_PENALTY
    return _L1_PENALTY * min(_PENALTY_EVIDENCE_SCALE / evidence[cue], 1) ** 2


def _mark_distinct_cues(
    hit_cues: np.ndarray, hit_sentences: np.ndarray, n_cues: int
) -> np.ndarray:
    """Flag one cue per group matching exactly the same sentences, so a word is not penalised once per stem."""
    signatures = np.zeros(n_cues, np.uint64)
    np.add.at(
        signatures,
        hit_cues,
        mix_hash64(mix_hash64(hit_sentences.astype(np.uint64) + np.uint64(1))),
    )
    return np.isin(np.arange(n_cues), np.unique(signatures, return_index=True)[1])


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    sentences = split_sentences(texts)
    sentence_ids, cue_ids = _find_cue_hits(
        sentences, pa.array(list(model.cues), pa.string())
    )
    weights, discounts = np.reshape(list(model.cues.values()), (-1, 2))[cue_ids].T
    discounted_weights = (
        weights - discounts * _log_lengths(sentences)[sentences.rows[sentence_ids]]
    )
    weight_sums = np.bincount(sentence_ids, discounted_weights, len(sentences.rows))
    logits = np.where(weight_sums > 0, _BIAS + weight_sums, -np.inf)
    hazards = _softplus(model.leak) + np.bincount(
        sentences.rows, _softplus(logits), len(texts)
    )

    probs = _sigmoid(logits)
    rows, starts, ends, probs = (
        values[probs >= SENTENCE_THRESHOLD]
        for values in (sentences.rows, sentences.starts, sentences.ends, probs)
    )
    data, offsets = flatten_bytes(texts)
    sentence_bytes = [
        data[start:end].tobytes()
        for start, end in zip(offsets[rows] + starts, offsets[rows] + ends)
    ]
    offending = pa.StructArray.from_arrays(
        [starts, ends, probs, pa.array(sentence_bytes, pa.string())],
        ["start", "end", "score", "sentence"],
    )
    offending_by_text = to_list_array(
        offending, rows.searchsorted(np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays(
        [-np.expm1(-hazards), offending_by_text], ["score", "offending"]
    )


def _log_lengths(sentences: Sentences) -> np.ndarray:
    return np.log1p(np.diff(sentences.words.offsets) / _SHORT_TEXT_WORDS)


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logits))
