import random
from collections import Counter

import pytest

from meritgrid.llm.substring_dedup import (
    find_repeated_passages,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force_dedup(texts, window):
    split = list(map(split_words, texts))
    windows = [
        [tuple(words[at : at + window]) for at in range(len(words) - window + 1)]
        for words in split
    ]
    counts = Counter(passage for own in windows for passage in own)
    expected = {}
    for number, (words, own) in enumerate(zip(split, windows)):
        gone = {
            at + step
            for at, passage in enumerate(own)
            if counts[passage] > 1
            for step in range(window)
        }
        expected[number] = (
            len(words),
            len(gone),
            " ".join(w for at, w in enumerate(words) if at not in gone),
        )
    return expected


def run_substring_dedup(spark, rows, *settings):
    return collect_by_id(
        remove_duplicate_substrings(documents(spark, rows), *settings),
        "n_words",
        "n_removed",
        "text",
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowded"),
    [(1, 9000, 2), (8, 3, 10**6), (8, 3, 300), (13, 2, 0)],
)
def test_texts_of_few_words_full_of_chance_repeats(spark, window, vocabulary, crowded):
    pick = random.Random(window)
    texts = [generate_text(pick.randrange(60), seed, vocabulary) for seed in range(120)]
    assert run_substring_dedup(
        spark, enumerate(texts), window, crowded
    ) == brute_force_dedup(texts, window)


@pytest.fixture(scope="module")
def planted():
    passage = generate_text(60, 1)
    long = generate_text(60_000, 2)
    straddled = generate_text(55, 3).split()
    return [
        *[
            f"{generate_text(seed % 40, seed)}\n{replace_random_words(passage, seed % 2, seed)}\t{generate_text(9, -seed)}"
            for seed in range(9, 200)
        ],
        *[
            long,
            replace_random_words(long, 30, 4),
            f"{generate_text(50, 5)} between {generate_text(50, 5)}",
            "ha " * 36,
            "ho " * 35,
            "a b " * 30,
        ],
        *[
            " ".join(straddled),
            " ".join(straddled[:40]),
            " ".join(straddled[10:45]),
            " ".join(straddled[21:]),
        ],
        *[
            generate_text(34, 6),
            generate_text(34, 6),
            generate_text(35, 7),
            generate_text(35, 7).upper(),
            None,
            "",
            " \n",
        ],
    ]


def test_copies_boilerplate_self_repeats_and_windows_across_the_ends_of_factors(
    spark, planted
):
    assert run_substring_dedup(spark, enumerate(planted), 35, 500) == brute_force_dedup(
        planted, 35
    )


def test_every_factor_stands_word_for_word_at_another_place(spark, planted):
    split = list(map(split_words, planted))
    factors = find_repeated_passages(
        documents(spark, enumerate(planted)), 35, 500
    ).collect()
    assert max(factor.length for factor in factors) > 500
    for doc_id, start, length, source_id, source_start in factors:
        assert length >= 35 and (doc_id, start) != (source_id, source_start)
        assert (
            split[doc_id][start : start + length]
            == split[source_id][source_start : source_start + length]
        )


def test_spans_are_merged_and_a_repeated_row_is_no_copy_of_itself(spark):
    listed = [
        (1, "a b c x a b c d"),
        (2, "b c d y"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "p q r"),
    ]
    result = remove_duplicate_substrings(documents(spark, listed), window=3)
    assert collect_by_id(result, "spans", "text") == {
        1: ([(0, 3), (4, 4)], "x"),
        2: ([(0, 3)], "y"),
        3: ([], "p q r"),
    }


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_tables_without_a_window(spark, texts):
    assert run_substring_dedup(spark, enumerate(texts)) == brute_force_dedup(texts, 50)
