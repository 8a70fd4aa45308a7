import random
from itertools import combinations

import pytest

from meritgrid.llm import jaccard_join
from meritgrid.llm.components import connected_components
from meritgrid.llm.frames import Workspace
from meritgrid.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    generate_words,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(texts, config):
    """Return each text's shingle count, component ID and link count by comparing all pairs."""
    n = config.shingle_words
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= config.min_percent * len(left | right)
    ]
    components = find_connected_components(range(len(texts)), edges)
    endpoints = [node for edge in edges for node in edge]
    return {
        doc_id: (len(shingles), components[doc_id], endpoints.count(doc_id))
        for doc_id, shingles in enumerate(shingle_sets)
    }


def assert_matches_brute_force(spark, texts, config, count_links, block_size=512):
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), config, count_links, block_size
    )
    expected = {
        doc_id: values[: 2 + count_links]
        for doc_id, values in brute_force_components(texts, config).items()
    }
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected


@pytest.mark.parametrize("count_links", [False, True])
def test_matches_brute_force_when_regions_are_split_recursively(
    spark, monkeypatch, count_links
):
    base_text = generate_text(80, 1)
    chain_words = generate_words(400, 2)
    shared_passage = generate_text(70, 3)
    texts = [
        *[
            replace_random_words(base_text, 1 + seed % 3, seed, vocabulary=3)
            for seed in range(150)
        ],
        *[" ".join(chain_words[start : start + 60]) for start in range(0, 340, 4)],
        *[
            f"{shared_passage} {generate_text(seed % 30, seed)}"
            for seed in range(100, 160)
        ],
        *[generate_text(4 + seed % 9, seed, vocabulary=3) for seed in range(200, 400)],
        # Dissimilar clusters that still share their least frequent shingles.
        *[
            f"{generate_text(40, 1000 + cluster)} the end {suffix}"
            for cluster in range(8)
            for suffix in range(40)
        ],
    ]
    random.Random(4).shuffle(texts)
    original_tiles, depths = jaccard_join._tiles, []

    def record_depth(members_df, block_size):
        depths.append(
            members_df.selectExpr("max(regexp_count(region, '/'))").first()[0]
        )
        return original_tiles(members_df, block_size)

    monkeypatch.setattr(jaccard_join, "_tiles", record_depth)
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(2, 85), count_links, block_size=16
    )
    assert depths[0] > 1


def test_groups_near_duplicates_of_one_document_without_pairwise_comparison(
    spark, monkeypatch
):
    base_text = generate_text(150, 1)
    original_tiles = jaccard_join._tiles
    member_counts = []
    texts = [
        replace_random_words(base_text, 1 + seed % 3, seed) for seed in range(3000)
    ]
    texts[1234] = base_text

    def record_member_count(members_df, block_size):
        member_counts.append(members_df.count())
        return original_tiles(members_df, block_size)

    monkeypatch.setattr(jaccard_join, "_tiles", record_member_count)
    assert set(
        collect_by_id(
            find_near_duplicates(documents(spark, enumerate(texts))), "component_id"
        ).values()
    ) == {0}
    assert member_counts == [0]


def test_handles_threshold_boundary_and_extreme_text_lengths(spark):
    words = generate_words(12, 1)
    long_text = generate_text(100_000, 2)
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        generate_text(11, 3),
        generate_text(10, 3),
        long_text,
        replace_random_words(long_text, 1500, 4),
    ]
    texts += [replace_random_words(long_text, 2000, 5), None, None, "", " "]
    texts += ["a", "A", "a b", "A\n\tB ", "b a", "É", "é", "x x x x", "x x x"]
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(3, 90), count_links=True, block_size=1
    )


def test_deduplicates_rows_and_handles_empty_input(spark):
    text = generate_text(200, 1)
    records = [
        (2**62, text),
        (2**62, text),
        (-5, replace_random_words(text, 2, 2)),
        (None, text),
        (3, "something else"),
    ]
    assert collect_by_id(
        find_near_duplicates(documents(spark, records)), "component_id"
    ) == {2**62: -5, -5: -5, 3: 3}
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *[(399, leaf) for leaf in range(100, 399)], (7, 7)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    expected = {
        node: root
        for node, root in find_connected_components(range(700), edges).items()
        if node != root
    }
    with Workspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame(edges, "one LONG, another LONG"), workspace
        )
        assert collect_by_id(components_df, "component_id") == expected


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="min_percent"):
        SimilarityConfig(min_percent=0)
