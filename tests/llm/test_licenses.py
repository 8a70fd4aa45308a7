import random
import re
import textwrap
from fractions import Fraction
from itertools import pairwise

import pytest

from meritgrid.llm.license_templates import TEMPLATES, LicenseTemplate
from meritgrid.llm.licenses import find_license_passages, scan_licenses
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import rows


def test_detects_notices_regardless_of_formatting(spark):
    mit_text = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    mit_comment = textwrap.indent(
        textwrap.fill(mit_text.replace("merge, ", ""), 60), " * "
    )
    licenses_by_text = {
        f"{generate_text(90, 1)}\nReleased under the MIT License.\n{generate_text(90, 2)}": [
            "MIT"
        ],
        f"{generate_text(150_000, 3)}. LICENCED UNDER CC BY-NC 4.0! {generate_text(9, 4)}": [
            "CC-BY-NC-4.0"
        ],
        f"A tool\n\n{mit_comment}\n\n{generate_text(400, 5)}": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "This work is licensed under the GNU General\r\nPublic License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under the Apache License, Version 2.0. All rights reserved.": [
            "All-Rights-Reserved",
            "Apache-2.0",
        ],
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{generate_text(50, 6)}": [
            "GPL-2.0"
        ],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1"],
        "<!-- SPDX-License-Identifier: MIT -->": ["MIT"],
        "SPDX-License-Identifier: Zlib": [],
        "This work is licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "They reserved all the tables under the license of the landlord.": [],
        "license": [],
        "": [],
        None: [],
    }
    scanned_df = scan_licenses(documents(spark, enumerate(licenses_by_text)))
    assert collect_by_id(scanned_df, "licenses", "license") == {
        doc_id: (licenses, licenses[0] if licenses else None)
        for doc_id, licenses in enumerate(licenses_by_text.values())
    }


def test_detects_notices_inside_longer_sentences(spark):
    # The notices and copyright holders are synthetic test data.
    gpl_header = next(
        template.text for template in TEMPLATES if "either version 3" in template.text
    )
    licenses_by_text = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This article is licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This project is licensed under the Apache License, Version 2.0.": [
            "Apache-2.0"
        ],
        "Copyright 2024 Acme, all rights reserved.": ["All-Rights-Reserved"],
        "Code released under the ISC\nLicense and logo with all rights reserved": [
            "All-Rights-Reserved",
            "ISC",
        ],
        f"{generate_text(9, 1)} this work is licensed under the GNU General Public License version 3 for now": [
            "GPL-3.0"
        ],
        f"{generate_text(99, 3)} {gpl_header.replace('and/or', 'or').rstrip('.')} {generate_text(99, 4)}": [
            "GPL-3.0"
        ],
        "We note that this work is licensed under the Zlib License for now.": [],
        "so all rights reserved " * 5000: ["All-Rights-Reserved"],
        **{
            f"{generate_text(offset, 5)} {gpl_header.rstrip('.')} {generate_text(30, 6)}": [
                "GPL-3.0"
            ]
            for offset in range(140)
        },
    }
    scanned_df = scan_licenses(documents(spark, enumerate(licenses_by_text)))
    assert collect_by_id(scanned_df, "licenses") == dict(
        enumerate(licenses_by_text.values())
    )
    passages_df = find_license_passages(
        documents(spark, [(1, "Our tool is Released under the MIT License, as ever.")])
    )
    assert rows(passages_df) == [
        (1, "released under the mit license", "MIT", "permissive", 1.0)
    ]


@pytest.mark.parametrize("percent", [50, 80])
def test_pruned_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    lines = [
        rng.choices(["a", "bb", "ccc", "dddd", "eeeee"], k=rng.randrange(1, 14))
        for _ in range(330)
    ]

    def dice_coefficient(passage, template):
        passage_bigrams = set(pairwise(passage))
        template_bigrams = set(pairwise(template))
        return Fraction(
            2 * len(passage_bigrams & template_bigrams),
            len(passage_bigrams) + len(template_bigrams) or 1,
        )

    def score_line(line, template):
        windows = [
            line[start : start + len(template)]
            for start in range(len(line) - len(template) + 1)
        ]
        return max(dice_coefficient(passage, template) for passage in [line, *windows])

    expected = {}
    for doc_id, line in enumerate(lines[30:]):
        scores = [score_line(line, template) for template in lines[:30]]
        best_score = max(scores)
        expected[doc_id] = (
            (f"{scores.index(best_score):02}", float(best_score))
            if 100 * best_score >= percent
            else (None, None)
        )
    templates = [
        LicenseTemplate(f"{i:02}", "any", " ".join(line))
        for i, line in enumerate(lines[:30])
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, lines[30:]))), templates, percent
    )
    assert (
        any(name for name, _ in expected.values())
        and collect_by_id(scanned_df, "license", "dice") == expected
    )


def test_deduplicates_license_passages(spark):
    text = "All rights reserved.\nSomething else.\nAll rights reserved."
    passages_df = find_license_passages(
        documents(spark, [(1, text), (1, text), (None, text)])
    )
    assert rows(passages_df) == [
        (1, "All rights reserved", "All-Rights-Reserved", "restricted", 1.0)
    ]


def test_scan_avoids_python_udfs_and_cross_joins_and_handles_empty_inputs(
    spark, capsys
):
    scanned_df = scan_licenses(documents(spark, [(1, "All rights reserved.")]))
    scanned_df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", capsys.readouterr().out
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert collect_by_id(
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), []), "licenses"
    ) == {1: []}
