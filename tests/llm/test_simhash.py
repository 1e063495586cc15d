"""Tests for SimHash near-duplicate groups against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from isotherm.llm.covering import build_covering_masks, find_spanning_edges
from isotherm.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from isotherm.operators.components import connected_components
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_groups(values: set[int], radius: int) -> list[set[int]]:
    groups = []
    while values:
        group, frontier = set(), {min(values)}
        while frontier:
            group, values = group | frontier, values - frontier
            frontier = {
                value
                for value in values
                if any((value ^ node).bit_count() <= radius for node in frontier)
            }
        groups.append(group)
    return groups


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_ids = {}
    for group in reference_groups({value for _, value in fingerprints}, 2):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, value, min_ids[value]) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [make_prose(1, 600) + f" edit {i}" for i in range(60)]
    texts = [
        *near_duplicates,
        *[make_prose(2, 80)] * 150,
        make_prose(2, 80).upper(),
        *(make_prose(seed, 50) for seed in range(3, 40)),
    ]
    return [
        *enumerate(texts),
        (0, "another text under a taken id"),
        (None, make_prose(2, 80)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = build_covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


def test_single_split_bounds_bucket_size():
    assert all(
        (~refined % 2**64).bit_count() <= 12
        for mask in build_covering_masks(2)
        for refined in build_covering_masks(2, mask)
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 4_096), (2, 8), (3, 64)])
def test_spanning_edges_preserve_connectivity_in_dense_cluster(
    spark, radius, max_bucket
):
    rng = random.Random(radius)
    centre = rng.getrandbits(64) | 1 << 63
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 7)))
        for _ in range(700)
    }
    fingerprints_df = table(
        spark, "fingerprint long", [(signed(value),) for value in values]
    )
    groups = [sorted(map(signed, group)) for group in reference_groups(values, radius)]
    assert 1 < len(groups) < len(values) - 200
    components_df = connected_components(
        find_spanning_edges(fingerprints_df, radius, max_bucket)
    )
    assert_same_rows(
        components_df, [(member, group[0]) for group in groups for member in group[1:]]
    )


def test_groups_match_brute_force_with_large_table_plan(spark, scaled_out, rows):
    expected = [
        (doc_id, signed(value), min_id)
        for doc_id, value, min_id in reference_components(rows)
    ]
    assert len({value for _, value, min_id in expected if min_id == 0}) > 5
    assert_same_rows(
        find_near_duplicate_groups(with_clashing_columns(make_documents(spark, rows))),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    assert_extra_columns_preserved(deduplicated)
    components = reference_components(rows)
    min_ids = {value: doc_id for _, value, doc_id in components}
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        min_ids[min(group)] for group in reference_groups(set(min_ids), 2)
    )


def test_removes_duplicates_when_too_many_to_broadcast(spark, scaled_out):
    originals = [(i, make_prose(i, 40)) for i in range(20)]
    duplicates = [(i, originals[3][1]) for i in range(100, 400)]
    deduplicated_df = drop_near_duplicates(
        make_documents(
            spark,
            originals + duplicates + [originals[5]] * 250 + [(None, originals[7][1])],
        )
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), originals)
