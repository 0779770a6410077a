"""Tests for license scanning: cosine similarity against a Python reference, and inheritance in a synthetic file tree."""

from collections import Counter
from itertools import pairwise
from math import hypot, log
from textwrap import fill, indent

import pytest

from haulometer.llm.license_scan import match_templates, scan_licenses
from haulometer.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from haulometer.llm.queries import file_licenses
from haulometer.llm.tables import read_table
from tests.llm.support import prose, uses_python_workers, table, sort_rows_null_safe

SCHEMA = "doc_id bigint, path string, text string"

MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
BSD_HEADER = (
    "Copyright 2008, Google Inc.\nAll rights reserved.\n\n"
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n"
    "    * Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.\n"
    "    * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.\n{}\n"
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
THIRD_CLAUSE = (
    "    * Neither the name of Google Inc. nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n"
)


def longest_license_template(license):
    return fill(
        max((template for name, template in TEMPLATES if name == license), key=len), 76
    )


def test_cosine_similarity_matches_reference_tf_idf(spark):
    templates = [
        ("A", "free to use free to share"),
        ("B", "not free to sell"),
        ("C", "keep out"),
    ]
    passages = ["free to use", "you are not not free", "keep out", "nothing alike"]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + log(n)) * (1 + log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    expected = {
        (passage, name): cosine
        for passage in passages
        for name, template in templates
        if (
            cosine := sum(
                weight * vectorize(template)[term]
                for term, weight in vectorize(passage).items()
            )
        )
    }
    input_df = spark.sql(
        "SELECT col AS notice, col AS passage FROM explode(split(:joined, ','))",
        {"joined": ",".join(passages)},
    )
    result_df = match_templates(input_df, templates)
    assert not uses_python_workers(result_df)
    assert {
        (row.notice, row.license): row.cosine for row in result_df.collect()
    } == pytest.approx(expected)


def test_detects_headers_anywhere_in_text(spark):
    commented_headers = {
        name: f"{indent(longest_license_template(name), '# ')}\nimport os\n"
        for name in (
            "Apache-2.0",
            "GPL-2.0",
            "GPL-3.0",
            "LGPL-3.0",
            "MIT",
            "MPL-2.0",
            "BSD-2-Clause",
            "BSD-3-Clause",
        )
    }
    expected = [
        *commented_headers.items(),
        ("ISC", "// SPDX-License-Identifier: ISC"),
        (
            "MIT",
            "Copyright 2020 Nobody. All rights reserved.\nDistributed under the MIT licence.",
        ),
        ("GPL-3.0", "This file is licensed under the GNU GPLv3."),
        (
            "CC-BY-NC-4.0",
            f"{prose(0, 300_000)}. Licensed under CC BY-NC 4.0. Then more {prose(1, 50)}",
        ),
        ("CC-BY-4.0", "LICENSED!! UNDER!! CC!! BY!! 4.0.!!"),
        (RIGHTS_RESERVED, "All rights reserved."),
        (None, "She lost her driving licence under the sofa, without permission."),
        (None, ""),
        (None, None),
    ]
    files = [
        (doc_id, f"{doc_id}/file", text) for doc_id, (_, text) in enumerate(expected)
    ]
    actual = sorted(scan_licenses(table(spark, files, SCHEMA)).collect())
    assert [row.license for row in actual] == [license for license, _ in expected]


def test_detects_headers_across_line_widths_and_comment_styles(spark):
    headers = {
        "MPL-2.0": MOZILLA_HEADER,
        "BSD-2-Clause": BSD_HEADER.format(""),
        "BSD-3-Clause": BSD_HEADER.format(THIRD_CLAUSE),
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License.",
        "CC0-1.0": "The data files are all released under CC0 1.0 Universal.",
        "GPL-3.0": "This program is free software under the GNU General Public License, version 3.",
    }
    # The code and prose surrounding the headers are synthetic.
    code = "\n".join(f"call({prose(i, 6)})" for i in range(60))
    comment_styles = [
        *(("", prefix, "") for prefix in ("# ", "// ", "-- ", "REM ")),
        *(
            ("/*\n", " * ", " */"),
            ("<!--\n", "  - ", " -->"),
            ('"""\n', "", '"""'),
            ("\n", "", ""),
        ),
    ]
    files = [
        (
            name,
            f"{code}\n{opening}{indent(wrapped, prefix, lambda _: True)}{closing}\n{code}".replace(
                "\n", line_end
            ),
        )
        for name, header in headers.items()
        for width, line_end in [
            (24, "\n"),
            (32, "\n"),
            (46, "\n"),
            (60, "\r\n"),
            (69, "\n"),
            (80, "\n"),
            (999, "\n"),
        ]
        for wrapped in ["\n".join(fill(line, width) for line in header.split("\n"))]
        for opening, prefix, closing in comment_styles
    ]
    files += [
        (name, f"{code}\n{fill(headers[name], 46)}\n{code}")
        for name in ("CC-BY-NC-4.0", "GPL-3.0")
    ]
    files += [("ISC", f"{code}\nSPDX-License-Identifier: ISC\n{code}")]
    rows = [(doc_id, f"{doc_id}/file", text) for doc_id, (_, text) in enumerate(files)]
    actual = sorted(scan_licenses(table(spark, rows, SCHEMA)).collect())
    mismatches = [
        (row.doc_id, name, row.license, row.cosine)
        for row, (name, _) in zip(actual, files)
        if row.license != name
    ]
    assert (
        len(actual) == len(files) and not mismatches
    ), f"{len(mismatches)} of {len(files)}: {mismatches}"


def test_files_inherit_from_nearest_license_file(spark, no_broadcasts):
    gpl_text = (
        f"GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n{prose(0, 2000)}"
    )
    # (path, text, license, origin, path of the file declaring the license)
    tree = [
        ("LICENSE", longest_license_template("MIT"), "MIT", "license_file", "LICENSE"),
        ("main.py", None, "MIT", "inherited", "LICENSE"),
        *[("ab/deep/er/license.py", "", "MIT", "inherited", "LICENSE")] * 2,
        ("a/COPYING.txt", gpl_text, "GPL-2.0", "license_file", "a/COPYING.txt"),
        ("/a//b/./c.py", "pass", "GPL-2.0", "inherited", "a/COPYING.txt"),
        ("a/b/own.py", "# SPDX-License-Identifier: ISC", "ISC", "header", "a/b/own.py"),
        (
            "a/vendor/licence.md",
            "Ask first.",
            "NOASSERTION",
            "license_file",
            "a/vendor/licence.md",
        ),
        ("a/vendor/x.py", "pass", "NOASSERTION", "inherited", "a/vendor/licence.md"),
        (
            "dual/LICENSE-MIT",
            longest_license_template("MIT"),
            "MIT",
            "license_file",
            "dual/LICENSE-MIT",
        ),
        (
            "dual/LICENSE-ISC",
            longest_license_template("ISC"),
            "ISC",
            "license_file",
            "dual/LICENSE-ISC",
        ),
        ("dual/x.py", "pass", "ISC", "inherited", "dual/LICENSE-ISC"),
        (None, "pass", None, None, None),
    ]
    result_df = scan_licenses(
        table(spark, [(None, path, text) for path, text, *_ in tree], SCHEMA)
    )
    assert sort_rows_null_safe(
        result_df.drop("doc_id", "cosine")
    ) == sort_rows_null_safe((path, *expected) for path, _, *expected in tree)


def test_license_variants_resolve_to_exact_id_or_noassertion(spark):
    def make_license_text(title, body_license):
        return f"{title}\n\n{prose(0, 300)}\n\n{longest_license_template(body_license).partition('later version.')[2]}"

    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial-{} License."
    expected = [
        ("CC-BY-NC-SA-4.0", cc_notice.format("ShareAlike 4.0 International")),
        ("CC-BY-NC-ND-4.0", cc_notice.format("NoDerivatives 4.0 International")),
        ("CC-BY-NC-SA-3.0", cc_notice.format("ShareAlike 3.0 Unported")),
        ("MPL-1.1", "   MOZILLA PUBLIC LICENSE\n      Version 1.1\n\n1. Definitions."),
        (
            "GPL-1.0",
            make_license_text(
                "GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989", "GPL-3.0"
            ),
        ),
        (
            "LGPL-2.0",
            make_license_text(
                "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991", "GPL-2.0"
            ),
        ),
        # These versions have no template, and the last two are fictitious.
        ("NOASSERTION", cc_notice.format("ShareAlike 2.5 Generic")),
        ("NOASSERTION", "Released under the GNU General Public License."),
        ("NOASSERTION", "Licensed under the Apache License, Version 3.0."),
        (
            "NOASSERTION",
            make_license_text(
                "GNU GENERAL PUBLIC LICENSE\n Version 4, May 2040", "GPL-3.0"
            ),
        ),
    ]
    files = [
        (n, f"{n}/{name}", text)
        for n, (_, text) in enumerate(expected)
        for name in ("LICENSE", "main.c")
    ]
    actual = sorted(scan_licenses(table(spark, files, SCHEMA)).collect())
    assert [row.license for row in actual] == [
        license for license, _ in expected for _ in range(2)
    ]


def test_detects_declared_licenses_in_sample_documents(spark, sample_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public": "GPL-3.0",
        "NC 4": "CC-BY-NC-4.0",
    }
    documents_df = read_table(spark, sample_dir, "documents")
    rows = file_licenses(spark, sample_dir).join(documents_df, "doc_id").collect()
    results = [
        (
            row.license,
            {
                license
                for phrase, license in license_by_phrase.items()
                if phrase in row.text
            },
        )
        for row in rows
    ]
    assert (
        len(rows) == documents_df.count()
        and sum(bool(declared) for _, declared in results) > 10
    )
    assert [
        (license, declared)
        for license, declared in results
        if declared and license not in declared
    ] == []


def test_empty_table(spark):
    assert scan_licenses(table(spark, [], SCHEMA)).collect() == []
