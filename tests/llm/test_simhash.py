import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from contactloom.llm import queries
from contactloom.llm.hamming_trie import find_hamming_pairs, search_subtree_pair
from contactloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (fingerprints[doc_id], min(group)) for doc_id, group in groups.items()
    }


def make_clustered_keys():
    """Generate keys by random bit flips, so many are close in Hamming distance and share long prefixes."""
    rng = random.Random(0)
    keys = {0, 1, 2**63, 2**64 - 1}
    for _ in range(8):
        key = rng.getrandbits(64)
        for _ in range(40):
            keys.add(
                key := key ^ 1 << rng.choice([rng.randrange(64), rng.randrange(54, 64)])
            )
    return np.array(sorted(keys), np.uint64).view(np.int64)


def find_close_pairs(keys, max_distance):
    pairs = (
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(sorted(keys), 2)
    )
    return [pair for pair in pairs if pair[2] <= max_distance]


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_subtree_search_finds_each_close_pair_once(budget):
    keys = make_clustered_keys()
    pairs = zip(
        *(column.tolist() for column in search_subtree_pair(keys, keys, budget))
    )
    assert sorted((*sorted([a, b]), d) for a, b, d in pairs) == find_close_pairs(
        keys.tolist(), budget
    )


def test_finds_all_pairs_across_subtrees_of_uneven_depth(spark):
    keys = make_clustered_keys().tolist()
    pairs_df = find_hamming_pairs(
        make_documents(spark, [(key, "") for key in keys]).select("doc_id"), 2, 12
    )
    assert "Cartesian" not in get_physical_plan(
        pairs_df
    ) and "NestedLoop" not in get_physical_plan(pairs_df)
    assert sorted(
        (*sorted([a, b]), d) for a, b, d in pairs_df.collect()
    ) == find_close_pairs(keys, 2)


def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    words = generate_text("chain", 1_500).split()
    rows = make_edge_case_rows() + [
        (200 - n, " ".join(words[3 * n :])) for n in range(30)
    ]
    actual = collect_by_id(
        find_near_duplicate_groups(
            with_conflicting_columns(make_documents(spark, rows), "fingerprint")
        )
    )
    expected = brute_force(rows)
    assert {
        k: (r.fingerprint % 2**64, r.component_id) for k, r in actual.items()
    } == expected
    assert any(
        (simhash ^ expected[component_id][0]).bit_count() > 2
        for simhash, component_id in expected.values()
    )


def test_drop_near_duplicates_handles_duplicate_and_null_ids(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(n, "the same text") for n in (1, 1, 2, 2, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 1, 1]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        k: (k, f"{simhash:016x}", component_id)
        for k, (simhash, component_id) in brute_force(rows).items()
    }
    assert collect_by_id(queries.simhash_groups(spark, data_dir)) == expected
