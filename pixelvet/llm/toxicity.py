"""Toxicity scoring with a weighted lexicon.

Text is normalised so that obfuscated spellings match, and one Aho-Corasick pass finds all terms and
allowlisted phrases. The weights of the terms outside those phrases are summed and divided by the
text's length. A logistic function maps that density to a score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.llm.batches import group_start_mask, chunk_udf, sanitize_utf8
from pixelvet.llm.folding import TextNormalizer

# Common English abusive terms, weighted from 0 to 1. A higher weight means benign use is rarer.
INSULTS = {
    "asshole*": 1.0,
    "bastard": 0.8,
    "bitch*": 1.0,
    "clown": 0.5,
    "cretin": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "dumbass": 1.0,
    "fuck*": 1.0,
    "go to hell": 1.0,
    "i hate you": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser": 0.7,
    "losers": 0.7,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.7,
    "scum": 0.9,
    "scumbag*": 1.0,
    "shit": 0.7,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.7,
}

# Benign phrases in which those terms would be false positives.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

PREFIX_WILDCARD = "*"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the logistic parameters that map their density to a score.

    A term matches whole words, or a word prefix if it ends in ``*``. When several terms start at the
    same word, only the longest counts. The density is the total weight divided by the sum of the word count
    and ``padding_words``. This smoothing keeps a single hit from flagging a short text.
    """

    terms: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    padding_words: int = 150
    slope: float = 800.0
    intercept: float = -6.0

    def density(self, text: Column | str) -> Column:
        return chunk_udf(lambda: _LexiconMatcher(self).densities, "DOUBLE")(
            sanitize_utf8(text)
        )

    def score(self, text: Column | str) -> Column:
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.density(text)))


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Only the text column is scored, without truncation. A null or empty text scores like one with no hits,
    and identical texts get identical scores. Existing columns with the output names are overwritten and
    all others are preserved. No shuffle is needed, and empty input gives empty output.
    """
    scored = documents.withColumn("score", lexicon.score(text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, leaving the input columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_toxicity(packed, lexicon, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def normalize_terms(terms: Mapping[str, float]) -> dict[str, float]:
    """Normalise ``terms`` in the same way as the input text, preserving prefix wildcards."""
    normalizer = TextNormalizer()
    normalized = (
        (normalizer.skeleton(term), term.endswith(PREFIX_WILDCARD), weight)
        for term, weight in terms.items()
    )
    return {
        phrase + PREFIX_WILDCARD * is_prefix: weight
        for phrase, is_prefix, weight in normalized
        if phrase
    }


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon):
        allowlist = normalize_terms(dict.fromkeys(lexicon.exceptions, 0.0))
        weights = normalize_terms(lexicon.terms) | allowlist
        self._folder = TextNormalizer()
        self._padding = lexicon.padding_words
        self._weights = np.array(list(weights.values()), float)
        self._is_exception = np.array([term in allowlist for term in weights], bool)
        patterns = [f" {term} ".removesuffix(f"{PREFIX_WILDCARD} ") for term in weights]
        self._sizes = np.array(list(map(len, patterns)), np.int64)
        self._automaton = ahocorasick.Automaton()
        for pattern_id, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def densities(self, texts: pa.Array) -> pa.Array:
        joined_text, offsets, word_counts = self._folder.fold(texts.to_pylist())
        matches = self._automaton.iter(joined_text) if len(self._automaton) else ()
        ends, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        starts = ends - self._sizes[pattern_ids] + 1
        order = np.lexsort([-ends, starts])
        starts = starts[order]
        ends = ends[order]
        pattern_ids = pattern_ids[order]
        allowlisted_until = np.maximum.accumulate(
            np.where(self._is_exception[pattern_ids], ends, -1)
        )
        is_hit = group_start_mask(starts) & (ends > allowlisted_until)
        rows = np.searchsorted(offsets, starts[is_hit], side="right") - 1
        total_weights = np.bincount(
            rows, self._weights[pattern_ids[is_hit]], len(texts)
        )
        return pa.array(total_weights / np.maximum(word_counts + self._padding, 1))
