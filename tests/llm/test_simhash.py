import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from pixelvet.llm import components, queries, simhash
from pixelvet.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_text,
)
from tests.support.compare import assert_same, collect_rows, read_table_rows


def plain_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    fingerprints, labels = np.array(fingerprints, np.uint64), np.arange(
        len(fingerprints)
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_groups_match_all_pairs_reference(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [plain_fingerprint(row["text"]) for row in docs]
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": docs[root_index]["doc_id"],
        }
        for row, fingerprint, root_index in zip(
            docs, fingerprints, reference_components(fingerprints, 4)
        )
    ]
    assert_same(queries.simhash_groups(spark, sample_dir), expected)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A b\x0bC", "a b c d e", generate_text(1, 200_000)]
    actual = collect_sorted(
        make_documents(spark, texts).withColumn("bits", simhash.fingerprint("text"))
    )
    assert [row["bits"] % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )


@given(
    text=st.text("aB\xe9 \t\n\x0b\x1c\x85\xa0", max_size=60),
    stretch_bytes=st.integers(1, 12),
)
def test_fingerprint_is_independent_of_chunk_boundaries(
    monkeypatch, text, stretch_bytes
):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", stretch_bytes)
    for input_text in (text, text * 5):
        assert simhash._compute_simhash(
            input_text.encode(), 4
        ) % 2**64 == plain_fingerprint(input_text)


def test_peak_memory_stays_below_input_size_for_long_text():
    content = generate_text(2, 1_000).encode() * 600
    tracemalloc.start()
    simhash._compute_simhash(content, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(content)


@pytest.mark.parametrize(
    "max_distance, has_wide_segments", [(4, False), (4, True), (1, False)]
)
def test_groups_match_reference_for_chains_and_dense_clusters(
    spark, monkeypatch, max_distance, has_wide_segments
):
    limits = {"SHARD_ROWS": 20, "TILE_SIDE": 60, "_PAIRS_AT_ONCE": 900}
    for name, value in (
        limits | ({"_LOOKUP_COST": 0, "_VISIT_COST": 0} if has_wide_segments else {})
    ).items():
        monkeypatch.setattr(simhash, name, value)
    rng = random.Random(max_distance)

    def flip_bits(fingerprint, distance):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centers = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = centers + [
        flip_bits(center, max_distance + rng.randrange(2)) for center in centers
    ]
    fingerprints += [flip_bits(centers[0], rng.randrange(6)) for _ in range(300)]
    for _ in range(30):
        fingerprints.append(flip_bits(fingerprints[-1], max_distance))
    rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    grouped_df = simhash.group_fingerprints(
        create_literal_df(spark, rows, "label INT, fingerprint BIGINT"), max_distance
    )
    assert [
        row["smallest"] for row in collect_sorted(grouped_df, "label")
    ] == reference_components(fingerprints, max_distance)


@pytest.mark.parametrize("count", [0, 10**5, 10**11])
@pytest.mark.parametrize("max_distance", [0, 3, 4, 9])
def test_segments_cover_all_bits_and_max_distance(count, max_distance):
    segments = simhash.plan_segments(count, max_distance)
    assert [
        bit
        for segment in segments
        for bit in range(segment.shift, segment.shift + segment.width)
    ] == list(range(64))
    assert sum(segment.radius + 1 for segment in segments) > max_distance


def test_connected_components_of_chain_and_star_across_partitions(
    spark, monkeypatch, fixed_partitions
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    chain = random.Random(0).sample(range(100, 200), 100)
    pairs = [*zip(chain, chain[1:]), *((leaf, 50) for leaf in range(50))]
    edges = create_literal_df(
        spark, [sorted(pair, reverse=True) for pair in pairs], components.EDGE_SCHEMA
    )
    roots = dict(components.connected_components(edges).collect())
    assert roots == dict.fromkeys(range(1, 51), 0) | dict.fromkeys(range(101, 200), 100)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a.upper().replace("É", "é").replace("Ö", "ö")),
    ]
    rows += [(None, text_b), (3, None), (2, "")]
    df = create_literal_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id INT, text STRING, place STRING, row STRING",
    )
    deduplicated = collect_sorted(simhash.drop_near_duplicates(df))
    assert [tuple(row.values()) for row in deduplicated] == [
        (2, "", "x", "y"),
        (7, text_a, "x", "y"),
        (None, text_b, "x", "y"),
    ]
    groups = {
        (row["doc_id"], row["component_id"])
        for row in collect_rows(simhash.group_near_duplicates(df))
    }
    assert groups == {(None, 7), (7, 7), (9, 7), (None, None), (3, 2), (2, 2)}


def test_empty_table(spark):
    assert (
        simhash.group_near_duplicates(
            make_documents(spark, [], fingerprint="clash")
        ).collect()
        == []
    )
