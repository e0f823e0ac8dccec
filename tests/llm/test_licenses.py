"""Tests for licence detection and inheritance within a directory tree. All files are synthetic."""

import re
import textwrap
from random import Random

import pytest

from tests.builders import make_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from ticketrail.llm import licenses
from ticketrail.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ticketrail.llm.licenses import scan_licenses

FILES_SCHEMA = "path string, text string"
BSD = (
    "Copyright (c) 2020 A. Person\nAll rights reserved.\n\n"
    + TEMPLATES["BSD-3-Clause"][0]
)
GPL_HEADER = """\
# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version.
print("hello")
"""
REPO_FILES = {
    "repo/LICENSE": "Copyright (c) 2021 Somebody\n\n" + TEMPLATES["MIT"][1],
    "repo/main.py": "print(1)",
    "repo/a/b/c/deep.py": None,
    "./repo//spelt/oddly.py": "",
    "repo/own.py": GPL_HEADER,
    "repo/late.txt": make_edge_case_texts()[-1] + "\nLicensed under CC BY-NC 4.0.",
    "repo/tagged.c": "// SPDX-License-Identifier: Apache-2.0\nint x;",
    "repo/chat.txt": "She lost her driving license under the sofa, and asked permission to look for it.",
    "repo/vendor/COPYING.txt": BSD,
    "repo/vendor/lib/x.c": "int y;",
    "repo/vendored.c": "int z;",
    "repo/custom/LICENSE.md": "Ask us first.",
    "repo/custom/x.c": "",
    "elsewhere/x.c": "All rights reserved.",
    "elsewhere/y.c": "int y;",
    None: "Released under the MIT License.",
    "": None,
}


@pytest.fixture(scope="module")
def scanned(cluster_like) -> list:
    files = [*REPO_FILES.items(), ("repo/main.py", "print(1)")]
    return scan_licenses(
        with_conflicting_columns(make_dataframe(cluster_like, files, FILES_SCHEMA))
    ).collect()


def test_detects_notices_anywhere_in_text(scanned):
    assert {row.path: row.declared for row in scanned if row.declared} == {
        "repo/LICENSE": "MIT",
        "repo/own.py": "GPL-2.0",
        "repo/late.txt": "CC-BY-NC-4.0",
        "repo/tagged.c": "Apache-2.0",
        "repo/vendor/COPYING.txt": "BSD-3-Clause",
        "elsewhere/x.c": ALL_RIGHTS_RESERVED,
        None: "MIT",
    }
    assert all(
        (row.license, row.license_file) == (row.declared, None)
        for row in scanned
        if row.declared
    )
    assert {
        row.similarity for row in scanned if row.path in (None, "repo/late.txt")
    } == {1.0}


def test_inherits_from_nearest_license_file(scanned):
    root_license = ("MIT", "repo/LICENSE")
    assert {
        row.path: (row.license, row.license_file) for row in scanned if not row.declared
    } == {
        "repo/main.py": root_license,
        "repo/a/b/c/deep.py": root_license,
        "./repo//spelt/oddly.py": root_license,
        "repo/chat.txt": root_license,
        "repo/vendored.c": root_license,
        "repo/vendor/lib/x.c": ("BSD-3-Clause", "repo/vendor/COPYING.txt"),
        "repo/custom/LICENSE.md": (None, "repo/custom/LICENSE.md"),
        "repo/custom/x.c": (None, "repo/custom/LICENSE.md"),
        "elsewhere/y.c": (None, None),
        "": (None, None),
    }


def test_preserves_all_rows_and_columns(scanned):
    assert len(scanned) == len(REPO_FILES) + 1
    assert_columns_preserved(scanned, "license")


def test_detects_unmarked_notices_regardless_of_line_wrapping(spark):
    body = generate_text(Random(1), 600)
    long_line = generate_text(Random(2), 60).replace("\n", " ")
    files = {"MIT/long_line.txt": f"{long_line} Released under the MIT License."}
    for license_id in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"):
        notice = " ".join(TEMPLATES[license_id][0].split())
        for width in (72, 80):
            header = textwrap.fill(notice, width)
            clauses = "\n\n".join(
                textwrap.fill(clause, width)
                for clause in re.split(r" (?=\d\. )", notice)
            )
            files[f"{license_id}/{width}/paragraph.txt"] = f"{header}\n\n{body}"
            files[f"{license_id}/{width}/clauses.txt"] = f"{clauses}\n\n{body}"
            files[f"{license_id}/{width}/amid.txt"] = f"{body}\n{header}\n{body}"
            files[f"{license_id}/{width}/docstring.py"] = f'"""{header}"""\n{body}'
    result_rows = scan_licenses(
        make_dataframe(spark, list(files.items()), FILES_SCHEMA)
    ).collect()
    assert len(result_rows) == len(files)
    assert [
        row.path for row in result_rows if row.declared != row.path.partition("/")[0]
    ] == []


def test_detects_notices_without_keywords_and_ignores_incidental_matches(spark):
    expected = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Released under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        **dict.fromkeys(["MIT", "MIT Licence", "license: mit"], "MIT"),
        **dict.fromkeys(["Kommst du? Mit Freude.", "A Book. MIT Press."]),
    }
    result_rows = scan_licenses(
        make_dataframe(spark, [(text, text) for text in expected], FILES_SCHEMA)
    ).collect()
    assert {row.path: row.declared for row in result_rows} == expected


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_prefilter_does_not_drop_matches(spark, monkeypatch, threshold):
    rng, texts = Random(3), set()
    for words in [
        text.split() for variants in TEMPLATES.values() for text in variants
    ] * 8:
        start = rng.randrange(len(words))
        texts.add(
            " ".join(
                word
                for word in words[start : start + rng.randint(1, 40)]
                if rng.random() < 0.8
            )
        )
    files_df = make_dataframe(spark, [(text, text) for text in texts], FILES_SCHEMA)
    result_rows = set(scan_licenses(files_df, min_similarity=threshold).collect())
    monkeypatch.setattr(licenses, "_gate", lambda *_: lambda text: True)
    assert result_rows == set(
        scan_licenses(files_df, min_similarity=threshold).collect()
    )
    assert 100 < sum(row.declared is not None for row in result_rows) < len(texts)


def test_breaks_template_ties_by_license_name(spark):
    templates = {"B": ["free licence"], "A": ["free licence"], "C": ["other terms"]}
    assert (
        scan_licenses(
            make_dataframe(spark, [("x", "Free licence!")], FILES_SCHEMA),
            templates=templates,
        )
        .first()
        .license
        == "A"
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_dataframe(spark, [], FILES_SCHEMA)).isEmpty()
