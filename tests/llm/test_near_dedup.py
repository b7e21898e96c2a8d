import random
from itertools import combinations

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    replace_words,
    generate_text,
)
from tests.support import assert_rows, make_df
from tillroll.llm.arrays import mix_bits
from tillroll.llm.components import connected_components
from tillroll.llm.near_dedup import group_near_duplicates
from tillroll.llm.superminhash import compute_signatures


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + 5]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (id, len(shingles[id]), min(group), id == min(group))
        for id, group in groups.items()
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 90)
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        # Exactly at the Jaccard similarity threshold, and just below it.
        *(" ".join(unique_words[:size]) for size in (104, 79)),
        *("x ".join(unique_words[:size]) + "x" for size in (104, 78)),
        *["Two words", "two\nWORDS", "two words more", "É", "é"],
        # A transitive chain with dissimilar endpoints, and random variants near the threshold.
        *(
            replace_words(generate_text(3, 200), *range(0, 10 * step, 10))
            for step in range(0, 20, 3)
        ),
        *(
            replace_words(base_text, *rng.sample(range(150), rng.randint(3, 5)))
            for _ in range(450)
        ),
        *(f"{boilerplate} {generate_text(100 + n, 8 + n % 70)}" for n in range(150)),
        *[generate_text(4, 40)] * 100,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_rows(
        group_near_duplicates(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


def test_handles_empty_input(spark):
    assert_rows(group_near_duplicates(documents(spark, [])), [])


def test_finds_chain_and_star_components_across_partitions(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7, 7),
    ]
    actual = connected_components(
        make_df(spark, "a bigint, b bigint", edges).repartition(5), 150
    )
    expected_star = [(node, 1000) for node in (*range(1001, 1200), 2000)]
    assert_rows(actual, [*((node, 0) for node in range(1, 300)), *expected_star])


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    n_pairs, size = 600, 128
    # Each pair of sets has 20 of its 40 elements in common.
    members = np.arange(1, 40 * n_pairs + 1).reshape(n_pairs, 40)
    hashes = mix_bits(np.hstack([members[:, :30], members[:, 10:]]).ravel())
    signatures = compute_signatures(
        hashes, np.repeat(np.arange(2 * n_pairs), 30), 2 * n_pairs, size
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.5 * 0.5 / size


def test_early_termination_does_not_change_signature():
    hashes = mix_bits(np.arange(1, 301))
    singleton_sigs = compute_signatures(hashes, np.arange(300), 300, 64)
    assert (np.sort(singleton_sigs >> 40) == np.arange(64)).all()
    assert (
        compute_signatures(hashes, np.zeros(300, int), 1, 64)
        == singleton_sigs.min(axis=0)
    ).all()
