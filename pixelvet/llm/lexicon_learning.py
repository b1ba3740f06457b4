"""Learn a toxicity lexicon from labelled documents.

Spark computes the document frequency of each word and word prefix in toxic and clean examples. Terms
significantly associated with the toxic label are added to the seed terms, and all are weighted by how well
they predict it. Finally, the density-to-score calibration curve is fitted to a histogram of the examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.functions.randomness import DEFAULT_SEED, random_bits, bits_to_uniform
from pixelvet.llm.batches import (
    BATCH_BYTES,
    get_offsets,
    group_start_mask,
    iter_chunk_slices,
    map_batches,
    sanitize_utf8,
)
from pixelvet.llm.folding import TextNormalizer
from pixelvet.llm.toxicity import PREFIX_WILDCARD, Lexicon, normalize_terms
from pixelvet.runtime import pin, stage

MAX_EXAMPLES = 200_000
MAX_TERMS = 20_000
STEM_LENGTHS = range(4, 9)
# Longer tokens are not real words and would let the lexicon grow without bound.
_MAX_WORD_BYTES = 64
# Minimum weight for a learned term.
_MIN_WEIGHT = 0.5
# Pseudo-count: a term's prior weight counts as this many examples.
_PRIOR_EXAMPLES = 1
# Examples with the same label and the same bottom-k sketch of word hashes are treated as duplicates.
_SKETCH_SIZE = 4
_DENSITY_DECIMALS = 4
_MAX_NEWTON_ITERATIONS = 50


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed: Lexicon | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend and reweight ``seed`` using ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and adds at
    most ``max_terms`` terms. Exact and near-duplicate examples usually count once. Labels with a null id or
    a value other than 0 or 1 are ignored, and a document with conflicting labels is treated as toxic. The
    seed is returned unchanged unless both classes have an example that contains words.
    """
    seed = seed or Lexicon()
    examples = _select_training_examples(documents, labels, max_examples)
    partial_counts = map_batches(
        examples, _count_words, "term STRING, toxic BIGINT, total BIGINT"
    )
    word_counts = stage(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
        )
    )
    toxic, total, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("total"), F.count("*")
    ).first()
    if not toxic or toxic == total:
        return seed

    priors = normalize_terms(seed.terms)
    candidates = _select_candidate_terms(
        word_counts, list(priors), toxic / total, math.log(vocab_size), max_terms
    )
    lexicon = replace(
        seed, terms=_compute_term_weights(candidates, priors, toxic / total)
    )
    densities = examples.select(
        F.round(lexicon.density("text"), _DENSITY_DECIMALS).alias("density"), "toxic"
    )
    slope, intercept = _fit_platt_scaling(
        *np.array(sorted(densities.groupBy("density", "toxic").count().collect())).T
    )
    return replace(lexicon, slope=slope, intercept=intercept)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample and deduplicate training examples with one corpus scan. Each broadcast holds at most ``limit`` ids."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    sample_key = bits_to_uniform(random_bits(DEFAULT_SEED, "examples", "doc_id"))
    downsampled = (
        valid_labels.filter(sample_key * valid_labels.count() < limit)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = F.broadcast(downsampled.orderBy(sample_key).limit(limit))
    texts = stage(
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("text", sanitize_utf8("text"))
    )
    hashes = F.sort_array(
        F.array_distinct(
            F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
        )
    )
    deduplicated = texts.groupBy("toxic", F.slice(hashes, 1, _SKETCH_SIZE)).agg(
        F.min("doc_id").alias("doc_id")
    )
    return texts.join(
        F.broadcast(pin(deduplicated.select("doc_id"))), "doc_id", "semi"
    ).select("text", "toxic")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer()
    for batch in batches:
        for chunk in iter_chunk_slices(
            np.diff(get_offsets(batch["text"])), BATCH_BYTES
        ):
            joined, _, word_counts = normalizer.fold(batch["text"][chunk].to_pylist())
            if not word_counts.any():
                continue
            encoded = (
                pc.ascii_split_whitespace(pa.array([joined.strip()]))
                .flatten()
                .dictionary_encode()
            )
            row_word_keys = np.sort(
                np.repeat(np.arange(len(word_counts)), word_counts) << 32
                | encoded.indices.to_numpy()
            )
            rows, word_ids = np.divmod(
                row_word_keys[group_start_mask(row_word_keys)], 1 << 32
            )
            toxic = np.bincount(
                word_ids, batch["toxic"][chunk].to_numpy()[rows]
            ).astype(np.int64)
            counts = pa.record_batch(
                [encoded.dictionary, toxic, np.bincount(word_ids)],
                ["term", "toxic", "total"],
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(encoded.dictionary), _MAX_WORD_BYTES)
            )


def _select_candidate_terms(
    word_counts: DataFrame,
    seed_terms: list[str],
    base_rate: float,
    min_llr: float,
    limit: int,
) -> dict[str, np.ndarray]:
    """Return toxic and total counts for the seed terms and the words and stems most associated with the label.

    Terms are ranked by the log-likelihood ratio (LLR) of their toxic rate against the base rate.
    """
    stems = [
        F.when(
            F.length("term") > size,
            F.concat(F.substring("term", 1, size), F.lit(PREFIX_WILDCARD)),
        )
        for size in STEM_LENGTHS
    ]
    exploded = word_counts.withColumn(
        "term", F.explode(F.array("term", *stems))
    ).filter(F.isnotnull("term"))
    counts = exploded.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic_rate = F.col("toxic") / F.col("total")
    is_seed = F.col("term").isin(seed_terms)
    clean_component = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    llr = F.col("total") * (
        toxic_rate * F.log(toxic_rate / base_rate) + clean_component
    )
    is_predictive = (toxic_rate >= base_rate + _MIN_WEIGHT * (1 - base_rate)) & (
        llr >= min_llr
    )
    top_terms = (
        counts.filter(is_seed | is_predictive)
        .orderBy(is_seed.desc(), llr.desc(), "term")
        .limit(limit + len(seed_terms))
    )
    return {
        term: np.array([toxic, total]) for term, toxic, total in top_terms.collect()
    }


def _compute_term_weights(
    candidates: dict[str, np.ndarray], priors: dict[str, float], base_rate: float
) -> dict[str, float]:
    """Weight each term by how far it raises the toxic rate from the base rate towards 1.

    Scoring uses the longest match, so a stem is weighted only on words that no longer term covers.
    A learned stem does not apply to the word that is identical to the stem.
    """
    weights = dict(priors)
    for term in sorted(
        candidates, key=lambda term: (term.endswith(PREFIX_WILDCARD), -len(term))
    ):
        toxic, total = candidates[term].tolist()
        excess = (toxic - base_rate * total) / (1 - base_rate)
        weight = max(
            (excess + _PRIOR_EXAMPLES * priors.get(term, 0))
            / (total + _PRIOR_EXAMPLES),
            0,
        )
        if term in priors or weight >= _MIN_WEIGHT:
            weights[term] = weight
            for stem in candidates.keys() & _get_shorter_stems(term):
                candidates[stem] -= candidates[term]

    def get_inherited_weight(word: str) -> float:
        return next(
            (weights[stem] for stem in _get_shorter_stems(word) if stem in weights), 0.0
        )

    bare_words = (
        term.removesuffix(PREFIX_WILDCARD) for term in weights if term not in priors
    )
    return {word: get_inherited_weight(word) for word in bare_words} | weights


def _get_shorter_stems(term: str) -> list[str]:
    """Return the stems that are proper prefixes of a word or stem, longest first."""
    return [
        term[:size] + PREFIX_WILDCARD
        for size in reversed(STEM_LENGTHS)
        if size < len(term.removesuffix(PREFIX_WILDCARD))
    ]


def _fit_platt_scaling(
    density: np.ndarray, label: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve, using Platt's soft targets to keep them finite."""
    toxic, clean = count @ label, count @ (1 - label)
    target = np.where(label == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    design = np.column_stack([density, np.ones(len(density))])

    def log_loss(coefs: np.ndarray) -> float:
        return count @ (np.logaddexp(0, design @ coefs) - target * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        fitted = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T @ (design * (count * fitted * (1 - fitted))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (count * (target - fitted)))[0]
        coefs = min(
            [coefs, *(coefs + step / 2**halvings for halvings in range(10))],
            key=log_loss,
        )
    return float(coefs[0]), float(coefs[1])
