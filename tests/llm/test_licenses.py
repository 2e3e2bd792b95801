"""Test license scanning: cosine similarity against a reference implementation, and inheritance in a synthetic file tree."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pytest

from tests.building import make_df
from tests.llm.building import LONG_TEXT, generate_text, with_extra_columns
from tsquality.llm.license_templates import ALL_RIGHTS_RESERVED, default_templates
from tsquality.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"

GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
import sys"""

# Each case is (path, text, expected license, expected origin, expected license_path).
FILE_TREE_CASES = [
    (
        "a/LICENSE",
        "Copyright 2020 Someone\n\nReleased under the MIT licence.",
        "MIT",
        "license_file",
        "a/LICENSE",
    ),
    ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("./a//b/c/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/gnu.py", GNU_HEADER, "GPL-3.0", "header", "a/gnu.py"),
    (
        "a/long.txt",
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "a/long.txt",
    ),
    (
        "a/v/COPYING.txt",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        "license_file",
        "a/v/COPYING.txt",
    ),
    *[("a/v/w/x.c", "", "Apache-2.0", "inherited", "a/v/COPYING.txt")] * 9,
    (
        "a/own/LICENSE.md",
        "Ask us first.",
        "NOASSERTION",
        "license_file",
        "a/own/LICENSE.md",
    ),
    ("a/own/x", "text", "NOASSERTION", "inherited", "a/own/LICENSE.md"),
    (
        "ab/license.py",
        "She lost her fishing license at the lake last summer.",
        None,
        None,
        None,
    ),
    (
        "ab/both",
        "All rights reserved.\n\nReleased under the ISC License",
        "ISC",
        "header",
        "ab/both",
    ),
    (
        "ab/closed",
        "Copyright (c) 2021. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "header",
        "ab/closed",
    ),
    (None, "Released under the MIT License", "MIT", "header", None),
    (None, None, None, None, None),
    ("", "text", None, None, None),
]

# The copyright holders and surrounding text are fictional.
SHARED_LINES = {
    "Copyright (c) 2020 Acme Widget Corporation. Released under the MIT License.": "MIT",
    "Photo by Jane Doe, taken in Rome. Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Photo by Jane Doe (CC BY-NC-SA 4.0), taken in Rome on a rainy day": "CC-BY-NC-SA-4.0",
    "# This source code is licensed under the MIT license found in the\n# LICENSE file in the root directory.": "MIT",
    "Acme ships its widgets under the GNU Lesser General\nPublic License, version 3, and sells support": "LGPL-3.0",
    "Copyright 2020 Acme Widget Corporation of Rome, all rights reserved": ALL_RIGHTS_RESERVED,
    "Acme ships its widgets under the Eclipse Public License, Version 2.0, and sells support": None,
    "Jane Doe studied at MIT and got permission to renew a fishing license": None,
}

# The paragraphs of a BSD 3-Clause license file. The copyright holder is fictional.
BSD_PARAGRAPHS = [
    "Copyright (c) 2020, Acme Widget Corporation",
    """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met:""",
    """* Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.""",
    """* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """* Neither the name Acme nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
    """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
    OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
]


def test_files_use_own_notice_or_inherit_nearest_license_file(session):
    files = with_extra_columns(
        make_df(session, FILES_SCHEMA, [(None, *file[:2]) for file in FILE_TREE_CASES]),
        "license",
        "row",
        "directory",
    )
    result = (
        scan_licenses(files)
        .select("path", "license", "origin", "license_path")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        (path, *expected) for path, _, *expected in FILE_TREE_CASES
    )


def test_inline_notice_overrides_directory_license(spark):
    rows = [(n, f"a/{n}", text) for n, text in enumerate(SHARED_LINES)]
    result = scan_licenses(
        make_df(spark, FILES_SCHEMA, [*rows, (None, "a/LICENSE", "ISC License")])
    ).where("doc_id >= 0")
    expected = [
        (license, "header") if license else ("ISC", "inherited")
        for license in SHARED_LINES.values()
    ]
    assert [
        (row.license, row.origin) for row in result.orderBy("doc_id").collect()
    ] == expected


def test_standalone_notices_are_also_detected_when_embedded_in_text(spark):
    templates = default_templates(spark).collect()
    padding = generate_text(1, 30).replace("\n", " ")
    rows = [(n, "alone", text) for n, (_, text) in enumerate(templates)]
    rows += [
        (n, "amid", " ".join([padding, *text.split(), padding]))
        for n, (_, text) in enumerate(templates)
    ]
    detected = {
        (row.doc_id, row.path): row.license
        for row in scan_licenses(make_df(spark, FILES_SCHEMA, rows)).collect()
    }
    for n, (license, text) in enumerate(templates):
        # The bare abbreviation "MPL 2.0" has no keyword that marks it as a license notice.
        assert (
            detected[n, "alone"]
            == detected[n, "amid"]
            == (None if text == "MPL 2.0" else license)
        ), text


def test_matches_full_text_when_clauses_are_separate_paragraphs(spark):
    bsd3 = "\n\n".join(BSD_PARAGRAPHS)
    bsd2 = "\n\n".join(BSD_PARAGRAPHS[:4] + BSD_PARAGRAPHS[5:])
    rows = [
        (3, "three/LICENSE", bsd3),
        (3, "three/x.py", ""),
        (3, "three.c", f"/* {bsd3} */\n{generate_text(3, 900)}"),
    ]
    rows += [
        (2, "two/LICENSE", bsd2),
        (2, "two/x.py", ""),
        (2, "two.c", f"/* {bsd2} */\n{generate_text(2, 900)}"),
    ]
    result = scan_licenses(make_df(spark, FILES_SCHEMA, rows)).collect()
    assert {row.path: row.license for row in result} == {
        path: f"BSD-{n}-Clause" for n, path, _ in rows
    }
    assert min(row.similarity for row in result) > 0.9


def test_root_license_applies_to_all_files_and_ties_break_by_name(spark):
    templates = make_df(
        spark,
        "license string, text string",
        [("B", "twin license"), ("A", "twin license"), (None, "x")],
    )
    result = scan_licenses(
        make_df(
            spark, FILES_SCHEMA, [(1, "/LICENSE", "Twin License"), (2, "x/y/z", "")]
        ),
        templates,
    )
    assert [row.license for row in result.collect()] == ["A", "A"]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "open": "open license for all and for ever",
        "shut": "shut license for none",
    }
    notice = "an open open license for all"

    def extract_terms(text):
        return [*text.split(), *pairwise(text.split())]

    def to_unit_vector(text):
        doc_freq = Counter(
            term
            for template in templates.values()
            for term in set(extract_terms(template))
        )
        term_freq = Counter(extract_terms(text))
        weights = {
            term: (1 + math.log(term_freq[term]))
            * (1 + math.log(3 / (1 + doc_freq[term])))
            for term in term_freq
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * to_unit_vector(templates["open"]).get(term, 0)
        for term, weight in to_unit_vector(notice).items()
    )
    templates_df = make_df(spark, "license string, text string", templates.items())
    (result,) = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(1, "x", notice)]),
        templates_df,
        least_similarity=0.1,
    ).collect()
    assert (result.license, result.similarity) == (
        "open",
        pytest.approx(cosine, abs=1e-6),
    )


def test_detects_every_default_template_as_license_file(spark):
    files = default_templates(spark).selectExpr(
        "license AS doc_id", "md5(text) || '/LICENSE' AS path", "text"
    )
    assert scan_licenses(files).where("NOT doc_id <=> license").collect() == []


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).count() == 0
