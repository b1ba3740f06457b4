"""Small test corpora. All text is synthetic."""

import hashlib
import random

from pixelvet.runtime import create_literal_df
from tests.support.compare import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "ends in a blank line\n\n",
    "one",
    "Ünï cödé İ ẞ 世界 🙂🙂 e\u0301 \x00\x1f\x85\xa0 \u2003 \u3000x ▁ ▁▁",
    "it's we'll THEY'RE 12345 3.14 <s> </s> <|endoftext|> <unk> <0x0A>",
    "a" * 700,
    "ab" * 400,
    " " * 70 + "indented\r\n\r\n\ttabs   and  gaps   ",
]


def generate_text(seed, num_words):
    """Generate ``num_words`` random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = "ka lo mi né ru sa tö ve wi zu an el or ith ung".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, texts, **extra_columns):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with ``extra_columns`` as constant strings."""
    schema = ", ".join(
        ["doc_id BIGINT", "text STRING", *(f"{name} STRING" for name in extra_columns)]
    )
    return create_literal_df(
        spark,
        [(doc_id, text, *extra_columns.values()) for doc_id, text in enumerate(texts)],
        schema,
    )


def collect_sorted(df, key="doc_id"):
    return sorted(collect_rows(df), key=lambda row: (row[key] is None, row[key]))


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_true_runs(flags):
    """Return the half-open ``(start, stop)`` range of each maximal run of true flags."""
    padded = [False, *flags, False]
    boundaries = [
        index for index in range(len(flags) + 1) if padded[index] != padded[index + 1]
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
