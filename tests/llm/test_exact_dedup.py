import random

import pytest

from meritgrid.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import collect_by_id, documents


def brute_force_groups(texts):
    keys = [(text or "").encode().lower() for text in texts]
    groups = [
        [other_id for other_id, other_key in enumerate(keys) if other_key == key]
        for key in keys
    ]
    return {
        doc_id: (max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(groups)
    }


def collect_duplicate_groups(spark, rows, **options):
    return collect_by_id(
        find_exact_duplicates(documents(spark, rows), **options),
        "keep_id",
        "group_size",
        "kept",
    )


def test_groups_short_texts_ending_near_radix_digit_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aA\0éÉ", [9, 9, 1, 1, 1], k=rng.randrange(12)))
        for _ in range(400)
    ]
    texts += [None, None, "", " "]
    assert collect_duplicate_groups(
        spark, enumerate(texts), first_digit_bytes=1
    ) == brute_force_groups(texts)


def test_compares_long_texts_to_the_last_byte(spark):
    long_text = "Word " * 200_000
    texts = [
        long_text + "a",
        long_text + "b",
        long_text.upper() + "A",
        long_text,
        *["a common text"] * 500,
    ]
    assert collect_duplicate_groups(spark, enumerate(texts)) == brute_force_groups(
        texts
    )


def test_case_sensitive_matching_counts_duplicate_rows_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (3, "A"), (3, "a"), (None, "a")]
    assert collect_duplicate_groups(spark, rows, ignore_case=False) == {
        1: (3, 2, False),
        2: (2, 1, True),
        3: (3, 2, True),
    }


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == {}


def test_rejects_zero_first_digit_bytes(spark):
    with pytest.raises(ValueError, match="digit"):
        collect_duplicate_groups(spark, [], first_digit_bytes=0)
