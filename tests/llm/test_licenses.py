"""Tests for license detection: a file uses its declared license or inherits from the nearest license file."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise, product

import pytest

from tallyway.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyway.llm.licenses import match_passages, scan_licenses
from tests.llm.plain import generate_text

FILES_SCHEMA = "doc_id long, path string, text string"

CC0_EXCERPT = """\
Creative Commons Legal Code

CC0 1.0 Universal

2. Waiver. To the greatest extent permitted by, but not in contravention
of, applicable law, Affirmer hereby overtly, fully, permanently,
irrevocably and unconditionally waives, abandons, and surrenders all of
Affirmer's Copyright and Related Rights and associated claims and causes
of action, whether now known or unknown (including existing as well as
future claims and causes of action), in the Work (i) in all territories
worldwide, (ii) for the maximum duration provided by applicable law or
treaty (including future time extensions), (iii) in any current or future
medium and for any number of copies, and (iv) for any purpose whatsoever,
including without limitation commercial, advertising or promotional
purposes (the "Waiver"). Affirmer makes the Waiver for the benefit of each
member of the public at large and to the detriment of Affirmer's heirs and
successors, fully intending that such Waiver shall not be subject to
revocation, rescission, cancellation, termination, or any other legal or
equitable action to disrupt the quiet enjoyment of the Work by the public
as contemplated by Affirmer's express Statement of Purpose.
"""
CC_BY_EXCERPT = """\
Creative Commons {name} 4.0 International Public
License

By exercising the Licensed Rights (defined below), You accept and agree
to be bound by the terms and conditions of this Creative Commons {name}
4.0 International Public License ("Public License"). To the extent this
Public License may be interpreted as a contract, You are granted the
Licensed Rights in consideration of Your acceptance of these terms and
conditions, and the Licensor grants You such rights in consideration of
benefits the Licensor receives from making the Licensed Material
available under these terms and conditions.
"""


def format_as_comment(text, prefix):
    return textwrap.indent(textwrap.fill(text, 70), prefix)


def test_match_score_is_tf_idf_cosine_similarity(table):
    templates = {
        "one": ["use it use it freely", "keep this notice"],
        "two": ["do not use it"],
    }

    def count_terms(text):
        tokens = re.findall(r"\w+", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    template_terms = [
        count_terms(variant) for variants in templates.values() for variant in variants
    ]

    def compute_tf_idf(text):
        idf = {
            term: 1 + math.log(4 / (1 + sum(term in terms for terms in template_terms)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(
            weight * compute_tf_idf(right).get(term, 0)
            for term, weight in compute_tf_idf(left).items()
        )

    texts = ["Use it, freely!", "Please do NOT use", "unrelated"]
    passages = table(enumerate(texts), "passage_id long, text string").selectExpr(
        "passage_id", "text AS passage"
    )
    assert [
        row[:3] for row in sorted(match_passages(passages, templates).collect())
    ] == [
        (0, "one", pytest.approx(cosine_similarity(texts[0], templates["one"][0]))),
        (1, "two", pytest.approx(cosine_similarity(texts[1], templates["two"][0]))),
    ]


def test_license_detection_and_inheritance_edge_cases(table):
    # The projects and copyright holders are fictional test data.
    bsd = format_as_comment(
        f"Copyright 2020 Example. All rights reserved. {TEMPLATES['BSD-3-Clause'][-1]}",
        " * ",
    )
    apache = format_as_comment(TEMPLATES["Apache-2.0"][-1], "# ")
    gpl = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n" + generate_text(
        "terms", 300
    )
    cases = [
        (
            "app/LICENSE",
            f"Copyright (c) Example\n\n{TEMPLATES['MIT'][-1]}",
            "MIT",
            "license_file",
            None,
        ),
        ("app/main.py", "print(1)", "MIT", "inherited", "/app/"),
        ("/app//./src/deep/null.py", None, "MIT", "inherited", "/app/"),
        ("app/src/license_check.py", "", "MIT", "inherited", "/app/"),
        (
            "app/src/own.py",
            f"#!/bin/sh\n{apache}\nimport os",
            "Apache-2.0",
            "header",
            None,
        ),
        ("app/src/own.c", f"/*\n{bsd}\n */\nint x;", "BSD-3-Clause", "header", None),
        (
            "app/src/tag.rs",
            "// SPDX-License-Identifier: LGPL-2.1\nfn f() {}",
            "LGPL-2.1",
            "header",
            None,
        ),
        ("app/vendor/COPYING", gpl, "GPL-3.0", "license_file", None),
        (
            "app/vendor/lib/x.c",
            "She lost her driving license in the park.",
            "GPL-3.0",
            "inherited",
            "/app/vendor/",
        ),
        ("app/vendored/y.c", "y", "MIT", "inherited", "/app/"),
        ("app/odd/Licence.md", "Do as you like.", "NOASSERTION", "license_file", None),
        ("app/odd/LICENSE-ISC", TEMPLATES["ISC"][-1], "ISC", "license_file", None),
        ("app/odd/z", "z", "ISC AND NOASSERTION", "inherited", "/app/odd/"),
        (
            "book/long.txt",
            generate_text("long", 90_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        (
            "book/closed.txt",
            "Copyright Example. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            None,
        ),
        ("book/plain.txt", generate_text("plain", 50), None, "none", None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        ("", "text", None, "none", None),
    ]
    files = [(doc_id, path, text) for doc_id, (path, text, *_) in enumerate(cases)]
    rows = sorted(
        scan_licenses(
            table([*files, files[1], (None, "LICENSE", gpl)], FILES_SCHEMA)
        ).collect()
    )
    expected = [
        (doc_id, path, *license_fields)
        for doc_id, (path, _, *license_fields) in enumerate(cases)
    ]
    assert [row[:5] for row in rows] == sorted([*expected, expected[1]])
    assert {"BSD-3-Clause", ALL_RIGHTS_RESERVED} <= set(
        next(row.stated for row in rows if row.path == "app/src/own.c")
    )


def test_detects_embedded_notices_regardless_of_line_wrapping(table):
    def build_document(names, width, separator):
        notices = " | ".join(TEMPLATES[name][-1] for name in names)
        paragraphs = re.split(
            r" \| | (?=\d\. [RN]|The above|Th\w+ software is provided)", notices
        )
        return separator.join(
            textwrap.fill(part, width)
            for part in [
                generate_text("before", 900),
                *paragraphs,
                generate_text("after", 900),
            ]
        )

    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "MPL-2.0", "Unlicense"]
    cases = list(
        product(
            [*([name] for name in names), names],
            [40, 66, 78, 10_000],
            ["\n\n", "\r\n\r\n", "\n"],
        )
    )
    files = [
        (doc_id, "docs/README", build_document(*case))
        for doc_id, case in enumerate(cases)
    ]
    rows = sorted(scan_licenses(table(files, FILES_SCHEMA)).collect())
    assert [row.stated for row in rows] == [declared for declared, *_ in cases]
    assert [row.license for row in rows] == [
        "BSD-3-Clause" if declared == names else declared[0] for declared, *_ in cases
    ]


def test_creative_commons_licenses_are_detected_and_inherited(table):
    names = {
        "CC-BY-4.0": "Attribution",
        "CC-BY-NC-4.0": "Attribution-NonCommercial",
        "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
        "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
        "CC-BY-ND-4.0": "Attribution-NoDerivatives",
        "CC-BY-SA-4.0": "Attribution-ShareAlike",
    }
    excerpts = {"CC0-1.0": CC0_EXCERPT} | {
        spdx_id: CC_BY_EXCERPT.format(name=name) for spdx_id, name in names.items()
    }
    cases = []
    for spdx_id, excerpt in excerpts.items():
        # Synthetic filler text replaces the remaining license sections.
        cases.append(
            (
                f"{spdx_id}/LICENSE",
                f"{excerpt}\n{generate_text('terms', 2000)}",
                spdx_id,
                "license_file",
                [spdx_id],
            )
        )
        cases.append((f"{spdx_id}/data.csv", "1,2", spdx_id, "inherited", []))
    rows = sorted(
        scan_licenses(
            table(
                [(doc_id, *row[:2]) for doc_id, row in enumerate(cases)], FILES_SCHEMA
            )
        ).collect()
    )
    assert [(row.license, row.origin, row.stated) for row in rows] == [
        row[2:] for row in cases
    ]


def test_empty_input_returns_no_rows(table):
    assert scan_licenses(table([], FILES_SCHEMA)).count() == 0
