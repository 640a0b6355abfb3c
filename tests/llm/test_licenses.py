"""Tests for license detection: reference cosine similarities and inheritance in a synthetic directory tree."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path, PurePosixPath
from pydoc_data.topics import topics

import pytest

from seatgauge.llm import licenses
from seatgauge.llm.license_templates import FULL_TEXTS, TEMPLATES, TEXTS, UNKNOWN
from seatgauge.llm.licenses import scan_licenses
from tests.llm.made_up import (
    to_multiset,
    make_df,
    generate_text,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, path string, text string"
# The copyright holder and all file contents are synthetic.
COPYRIGHT_HEADER = "Copyright (c) 2019 Example Holder. All rights reserved.\n\n"


def wrap_license_text(license_id, prefix=""):
    return textwrap.indent(
        textwrap.fill(" ".join(TEXTS[license_id].split()), 76), prefix
    )


# Each case is (path, text, expected license, expected origin, expected license path).
FILE_TREE_CASES = [
    (
        "a/LICENSE",
        COPYRIGHT_HEADER + wrap_license_text("MIT"),
        "MIT",
        "license_file",
        "a/LICENSE",
    ),
    ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("a/x/y/z/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    (
        "a/vendor/COPYING.txt",
        COPYRIGHT_HEADER + wrap_license_text("BSD-3-Clause"),
        "BSD-3-Clause",
        "license_file",
        "a/vendor/COPYING.txt",
    ),
    ("a/vendor/lib/util.c", "", "BSD-3-Clause", "inherited", "a/vendor/COPYING.txt"),
    ("a/vendored/util.c", "int x;", "MIT", "inherited", "a/LICENSE"),
    (
        "a/own.java",
        wrap_license_text("Apache-2.0", " * ") + "\nclass A {}",
        "Apache-2.0",
        "header",
        "a/own.java",
    ),
    (
        "a/two.c",
        wrap_license_text("BSD-2-Clause", "// "),
        "BSD-2-Clause",
        "header",
        "a/two.c",
    ),
    ("a/gnu.c", wrap_license_text("GPL-2.0", "# "), "GPL-2.0", "header", "a/gnu.c"),
    (
        "a/lesser.c",
        wrap_license_text("LGPL-3.0", "# "),
        "LGPL-3.0",
        "header",
        "a/lesser.c",
    ),
    (
        "a/tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn f() {}",
        "MPL-2.0",
        "header",
        "a/tag.rs",
    ),
    (
        "a/odd/LICENSE",
        "Proprietary and confidential.",
        UNKNOWN,
        "license_file",
        "a/odd/LICENSE",
    ),
    ("a/odd/file", "x", UNKNOWN, "inherited", "a/odd/LICENSE"),
    ("a/COPYRIGHT", None, UNKNOWN, "license_file", "a/COPYRIGHT"),
    (
        "a/src/license_check.py",
        "BANNED = ['GPLv3']",
        "GPL-3.0",
        "header",
        "a/src/license_check.py",
    ),
    ("a/src/main.py", "x", "MIT", "inherited", "a/LICENSE"),
    (
        "a/other.py",
        "This file is not licensed under the MIT License.",
        UNKNOWN,
        "header",
        "a/other.py",
    ),
    ("ab/file", "My driving license is under the mat.", None, "none", None),
    (
        "b/long",
        generate_text(0, 40_000) + "\nLicenced under CC BY-SA 4.0",
        "CC-BY-SA-4.0",
        "header",
        "b/long",
    ),
    (
        "b/closed",
        COPYRIGHT_HEADER,
        "LicenseRef-All-Rights-Reserved",
        "header",
        "b/closed",
    ),
    ("b/beside_headers", "x", None, "none", None),
    (
        "c/LICENSE-1",
        "Released under the ISC License.",
        "ISC",
        "license_file",
        "c/LICENSE-1",
    ),
    (
        "c/LICENSE-2",
        "Released under the ISC License.",
        "ISC",
        "license_file",
        "c/LICENSE-2",
    ),
    ("c/tie", "x", "ISC", "inherited", "c/LICENSE-2"),
    (None, "MIT License", "MIT", "header", None),
    (None, None, None, "none", None),
    ("", "", None, "none", None),
]


def collect_licenses(spark, texts, filename="notes.txt", **options):
    files_df = make_df(
        spark,
        [(doc_id, f"{doc_id}/{filename}", text) for doc_id, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    return [row.license for row in sorted(scan_licenses(files_df, **options).collect())]


def test_files_use_own_license_or_inherit_from_nearest_directory(spark):
    cases = [
        *enumerate(FILE_TREE_CASES),
        (1, FILE_TREE_CASES[1]),
        (None, FILE_TREE_CASES[2]),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            make_df(
                spark, [(doc_id, *case[:2]) for doc_id, case in cases], FILES_SCHEMA
            )
        )
    )
    assert to_multiset(result_df.drop("similarity").collect()) == to_multiset(
        (doc_id, case[0], *case[2:]) for doc_id, case in cases
    )


def test_all_files_inherit_root_license_and_tf_idf_similarity(spark):
    files_df = make_df(
        spark,
        [(1, "LICENSE", "Red red blue, pink"), (2, "x/y", ""), (3, "z", "")],
        FILES_SCHEMA,
    )
    shared_idf, unique_idf, unseen_idf = (
        1 + math.log(3 / (1 + doc_freq)) for doc_freq in (2, 1, 0)
    )
    red_weight = (1 + math.log(2)) * unique_idf
    cosine = (red_weight * unique_idf + shared_idf**2 + unique_idf**2) / math.hypot(
        unique_idf, shared_idf, unique_idf
    )
    cosine /= math.hypot(
        red_weight, shared_idf, unique_idf, unseen_idf, unseen_idf, unseen_idf
    )
    actual = scan_licenses(
        files_df, [("First", "red blue"), ("Second", "green blue")], min_similarity=0.1
    ).collect()
    assert [(row.license, row.similarity) for row in actual] == [
        ("First", pytest.approx(cosine, abs=1e-6))
    ] * 3


def test_long_license_file_with_many_notices_is_fully_scanned(spark):
    text = "".join(
        f"Copyright 2001 Holder {i}\n{generate_text(i, 5)}\n" for i in range(30_000)
    )
    assert (
        scan_licenses(
            make_df(spark, [(1, "LICENSE", text + "ISC License")], FILES_SCHEMA)
        )
        .first()
        .license
        == "ISC"
    )


def test_detects_notices_inside_paragraphs_and_without_line_breaks(spark):
    notices = [
        ("MIT", "Released under the MIT License."),
        (
            "MIT",
            "This project is licensed under the MIT License - see the LICENSE file for details.",
        ),
        ("MIT", "Distributed under the terms of the MIT license."),
        (
            "MIT",
            "Copyright Example Holder. All rights reserved. Licensed under the MIT License.",
        ),
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("LGPL-3.0", "under the GNU Lesser General Public License, version 3"),
        ("Apache-2.0", "shipped with the Apache License 2.0 attached"),
        ("AGPL-3.0", "see the GNU Affero General Public License v3.0"),
        ("CC-BY-NC-SA-4.0", "licenced under CC BY-NC-SA 4.0"),
        *(
            (license_id, f"Copyright 2019 Example Holder {' '.join(text.split())}")
            for license_id, text in TEXTS.items()
        ),
        (
            None,
            "My driving license was released under the new rules, version 2.0, and this work is done.",
        ),
    ]
    paragraphs = [
        f"{generate_text(1, 30)} {notice} {generate_text(2, 30)}"
        for _, notice in notices
    ]
    texts = (
        [notice for _, notice in notices]
        + paragraphs
        + [textwrap.fill(text, 45) for text in paragraphs]
    )
    assert (
        collect_licenses(spark, texts) == [license_id for license_id, _ in notices] * 3
    )


def test_respects_license_conditions_versions_and_negations(spark):
    notices = {
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "It is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": "CC-BY-NC-3.0",
        "Made available under the terms of the Eclipse Public License v1.0": "EPL-1.0",
        "SPDX-License-Identifier: BSD-4-Clause": "BSD-4-Clause",
        "SPDX-License-Identifier: Elastic-2.0": UNKNOWN,
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Mozilla Public License, Version 1.1": "MPL-1.1",
        "Licensed under the Apache License, Version 3.0": UNKNOWN,
        "Licensed under the GNU General Public License, version 2.0": "GPL-2.0",
        "This file isn't covered by the\n# Apache License, Version 2.0.": UNKNOWN,
        "It is not released under the MIT License but under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the GPLv2, not the MIT License.": "GPL-2.0",
        "Do not edit. Licensed under the MIT License.": "MIT",
    }
    texts = [
        *notices,
        *(
            f"{generate_text(1, 30)}. {notice}\n{generate_text(2, 30)}"
            for notice in notices
        ),
    ]
    assert dict(zip(texts, collect_licenses(spark, texts))) == dict(
        zip(texts, [*notices.values()] * 2)
    )


def test_random_directory_trees_match_reference_similarity_and_inheritance(spark):
    """The synthetic templates are over twice as long as any text, so each text is compared once, in full."""
    rng = random.Random(0)
    vocabulary = "permission red green blue black white pink".split()

    def generate_words(count):
        weights = [rng.random() ** 3 for _ in vocabulary]
        return " ".join(["permission", *rng.choices(vocabulary, weights, k=count)])

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text):
        idf = {
            term: 1
            + math.log(
                5
                / (1 + sum(term in count_terms(template) for _, template in templates))
            )
            for term in count_terms(text)
        }
        return {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }

    def find_best_match(text):
        text_vector, scores = compute_tf_idf(text), []
        for license_id, template_vector in (
            (license_id, compute_tf_idf(template)) for license_id, template in templates
        ):
            template_norm = math.hypot(*template_vector.values())
            dot_product = sum(
                text_vector[term] * template_vector.get(term, 0) for term in text_vector
            )
            scores.append(
                (
                    round(
                        dot_product
                        / template_norm
                        / (math.hypot(*text_vector.values()) or 1),
                        6,
                    ),
                    license_id,
                )
            )
        return max(scores)[::-1] if max(scores)[0] >= 0.6 else None

    templates = [(license_id, generate_words(30)) for license_id in "ABCD"]
    directories = [
        "".join(rng.choices(["x/", "y/", "xy/"], k=rng.randint(1, 4)))
        for _ in range(300)
    ]
    paths = sorted(
        {
            directory + rng.choice(["LICENSE", "a.c", "b.c", "c.c", "d.c"])
            for directory in directories
        }
        | {"z/a.c"}
    )
    texts = {
        path: rng.choice(["", generate_words(rng.randint(0, 12))]) for path in paths
    }
    expected = {}
    for path in paths:
        license_paths = [
            candidate
            for directory in PurePosixPath(path).parents
            if (candidate := str(directory / "LICENSE")) in texts
        ]
        source_path = (
            path if find_best_match(texts[path]) else next(iter(license_paths), None)
        )
        expected[path] = (
            (*(find_best_match(texts[source_path]) or (UNKNOWN, None)), source_path)
            if source_path
            else (None,) * 3
        )
    actual = scan_licenses(
        make_df(spark, [(0, *file) for file in texts.items()], FILES_SCHEMA),
        templates,
        0.6,
    ).collect()
    assert {
        row.path: (row.license, row.similarity, row.license_path) for row in actual
    } == expected
    assert len({license_id for license_id, *_ in expected.values()}) == 6


def test_candidate_passages_are_small_fraction_of_real_code_and_prose(spark):
    code = [file.read_text() for file in Path(textwrap.__file__).parent.glob("*.py")]
    prose = [
        "\n".join(" ".join(paragraph.split()) for paragraph in text.split("\n\n"))
        for text in topics.values()
    ]
    for texts in (code, prose):
        files_df = make_df(
            spark, [(0, "file", text) for text in texts], FILES_SCHEMA
        ).repartition(8)
        passages_df = licenses._with_passages(
            files_df, licenses._select_cues(spark, TEMPLATES)
        ).selectExpr("inline(passages)")
        assert (
            passages_df.selectExpr("sum(length(passage))").first()[0] or 0
        ) < 0.03 * sum(map(len, texts))


def test_detects_reworded_notice_but_ignores_bare_version(spark):
    reworded = f"{generate_text(1, 30)}. Licensed under MIT. {generate_text(2, 30)}"
    assert collect_licenses(
        spark, [reworded, "Version 2.0", f"Version 2\n{generate_text(3, 30)}"]
    ) == ["MIT", None, None]


def test_full_license_texts_are_distinguished_by_version_and_inherited(spark):
    license_ids = "Apache-2.0 CC0-1.0 EPL-2.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()
    cases = [
        ("lesser/COPYING", FULL_TEXTS["GPL-3.0"], "GPL-3.0"),
        ("lesser/COPYING.LESSER", FULL_TEXTS["LGPL-3.0"], "LGPL-3.0"),
        ("lesser/main.c", "int x;", "LGPL-3.0"),
        ("joined/LICENSE", FULL_TEXTS["GPL-3.0"] + FULL_TEXTS["LGPL-3.0"], "LGPL-3.0"),
    ]
    for license_id in license_ids:
        cases += [
            (f"{license_id}/COPYING", FULL_TEXTS[license_id], license_id),
            (f"{license_id}/src/main.c", "int x;", license_id),
            (
                f"terms/{license_id}/LICENSE",
                COPYRIGHT_HEADER
                + FULL_TEXTS[license_id].split("END OF TERMS AND CONDITIONS")[0],
                license_id,
            ),
            (
                f"flat/{license_id}.txt",
                " ".join(
                    [
                        generate_text(1, 3000),
                        *FULL_TEXTS[license_id].split(),
                        generate_text(2, 3000),
                    ]
                ),
                license_id,
            ),
        ]
    actual = scan_licenses(
        make_df(
            spark,
            [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)],
            FILES_SCHEMA,
        )
    ).collect()
    assert {row.path: row.license for row in actual} == {
        path: license_id for path, _, license_id in cases
    }
    assert {row.similarity for row in actual if row.path.endswith("COPYING")} == {1.0}


def test_full_text_with_affero_name_and_clause_is_classified_as_agpl(spark):
    # This is a synthetic variant of the GPL, written for this test.
    text = (
        FULL_TEXTS["GPL-3.0"]
        .replace("GNU General", "GNU Affero General")
        .replace("GNU GEN", "GNU AFFERO GEN")
    )
    clause = """13. Remote Network Interaction. Your modified version must prominently offer all users interacting with
        it remotely through a computer network (if your version supports such interaction) an opportunity to receive
        the Corresponding Source, through some standard or customary means. Use with"""
    assert collect_licenses(
        spark, [text.replace("13. Use with", clause)], "LICENSE"
    ) == ["AGPL-3.0"]


def test_detects_every_template_as_file_header(spark):
    texts = [
        f"{textwrap.indent(template, '# ')}\n{generate_text(0, 40)}"
        for _, template in TEMPLATES
    ]
    assert collect_licenses(spark, texts) == [license_id for license_id, _ in TEMPLATES]


def test_custom_templates_do_not_require_standard_license_keywords(spark):
    # These licenses are synthetic test data.
    templates = [
        ("Tea", "Whoever enjoys this program owes the baker a pot of tea"),
        ("Free", "Übertragbar"),
    ]
    headers = [
        "Whoever enjoys this\nprogram owes the\nbaker a pot\nof tea",
        "Whoever enjoys this program owes the",
    ]
    texts = [
        f"{header}\n{generate_text(0, 40)}"
        for header in (*headers, "ÜBERTRAGBAR", "A pot")
    ]
    assert collect_licenses(spark, texts, templates=templates) == [
        "Tea",
        "Tea",
        "Free",
        None,
    ]


def test_scans_empty_input_without_python_udfs(spark):
    result_df = scan_licenses(make_df(spark, [], FILES_SCHEMA))
    assert result_df.count() == 0
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
