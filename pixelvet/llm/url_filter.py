"""URL filtering with site rules and a weighted vocabulary.

A rule matching the URL's host and path takes precedence. Other URLs are classified by the terms found in
one Aho-Corasick pass: a URL is blocked by a single strict term, or by several distinct soft terms whose
total weight reaches a threshold.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.llm.batches import (
    ChunkTransform,
    chunk_udf,
    to_struct_array,
    sanitize_utf8,
    with_struct_fields,
)

# Terms that on their own indicate pornography, drug spam or pirated software.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "cialis",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "pornstar",
    "sexcam",
    "viagra",
    "warez",
    "xxx",
)

# Adult, gambling, pharmacy and advertising spam terms that also have legitimate uses, weighted by risk.
SOFT_TERMS = {
    "ads": 0.6,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "casino": 0.8,
    "cheap": 0.4,
    "click": 0.4,
    "crack": 0.5,
    "dating": 0.5,
    "escort": 0.7,
    "free": 0.4,
    "gambling": 0.7,
    "hot": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "nude": 0.8,
    "payday": 0.6,
    "pharmacy": 0.5,
    "pills": 0.7,
    "poker": 0.6,
    "replica": 0.6,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.7,
    "torrent": 0.6,
    "track": 0.4,
    "webcam": 0.4,
    "win": 0.4,
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HIT_FIELDS = "strict_hits INT, soft_hits INT, soft_weight DOUBLE"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class Vocabulary:
    """Lower-case terms, with the distinct count and total weight of soft terms required to block a URL."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_soft_weight: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary | None = None,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` or null, the counts of distinct hits, and a ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends before ``?`` or ``#``. Both
    are empty for a null URL or one without ``://``. The longest matching rule applies, and ties go to
    block rules. Terms are matched against the full percent-decoded URL, regardless of length, and
    count only with no letter on either side. A URL without hits, such as a null or empty one, is allowed.

    Rows are classified independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    vocabulary = vocabulary or Vocabulary()
    sanitized_url = sanitize_utf8(url)
    host = F.translate(
        F.regexp_extract(sanitized_url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    with_hits = with_struct_fields(
        pages,
        chunk_udf(lambda: _make_hit_counter(vocabulary), _HIT_FIELDS)(sanitized_url),
    )
    parsed = with_hits.withColumns(
        {
            "host": host,
            "path": F.regexp_extract(sanitized_url, _HOST_AND_PATH_PATTERN, 2),
        }
    )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    meets_soft_thresholds = (F.col("soft_hits") >= vocabulary.min_soft_hits) & (
        F.col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.col("strict_hits") > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    rule_names = [
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    no_rule = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(*rule_names, no_rule),
            "verdict": F.coalesce(*rule_verdicts, term_verdict),
        }
    )


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _make_hit_counter(vocabulary: Vocabulary) -> ChunkTransform:
    strict_terms = frozenset(vocabulary.strict)
    automaton = ahocorasick.Automaton()
    for term in (*strict_terms, *vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_terms(url: str) -> set[str]:
        padded = f" {unquote(url).lower()} "
        matches = automaton.iter(padded, 1, len(padded) - 1) if len(automaton) else ()
        return {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }

    def count_hits(urls: pa.Array) -> pa.StructArray:
        matched_terms = [find_terms(url) for url in urls.to_pylist()]
        soft_weights = [
            [vocabulary.soft[term] for term in sorted(terms - strict_terms)]
            for terms in matched_terms
        ]
        return to_struct_array(
            strict_hits=pa.array(
                [len(terms & strict_terms) for terms in matched_terms], pa.int32()
            ),
            soft_hits=pa.array(map(len, soft_weights), pa.int32()),
            soft_weight=pa.array(map(sum, soft_weights), pa.float64()),
        )

    return count_hits
