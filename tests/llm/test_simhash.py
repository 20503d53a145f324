import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from feedmill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.awkward import make_df
from tests.comparison import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> set[tuple]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


@pytest.fixture(scope="module")
def rows():
    words = prose(9, 300).split()
    variants = [
        " ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(0, 300, 6)
    ]
    return [
        *EDGE_CASE_ROWS,
        *enumerate([*variants, prose(9, 300).upper(), "ONE", "a b", "a b a b"], 100),
    ]


def test_fingerprints_and_components_match_brute_force(spark, rows, any_size):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 10

    def get_component_id(fingerprint):
        ids = (
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    result = find_near_duplicates(documents(spark, rows), bucket_size=8).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == (
        Counter(
            (doc_id, fingerprint, get_component_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        )
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


@pytest.mark.parametrize(
    ("distance", "blocks", "size"), [(3, 6, 1024), (3, 4, 16), (1, 2, 2)]
)
def test_skewed_buckets_preserve_components_with_few_edges(
    spark, as_if_large, distance, blocks, size
):
    rng = random.Random(size)
    bit_flips = (rng.sample(range(0, 63, 2), rng.randint(0, 5)) for _ in range(400))
    fingerprints = {-(2**63) + sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints |= {(1 << length) - 1 for length in range(0, 63, distance)}
    df = make_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = rows_of(link_fingerprints(df, distance, blocks, size))
    pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(set(edges)) < len(pairs) / 2


def test_keeps_one_document_per_component_and_preserves_schema(spark, any_size):
    rows = [
        (5, prose(1)),
        (3, prose(1).replace("the", "THE")),
        (None, prose(1)),
        (3, prose(2)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, prose(3)), (8, None), (9, "")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated.select("doc_id")) == [(None,), (3,), (3,), (8,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
