"""Tests for license detection, using synthetic repositories."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from textwrap import fill, indent

import pytest

from millrace.llm.license_templates import TEMPLATES
from millrace.llm.licenses import match_templates, with_licenses
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text

SCHEMA = "repository string, path string, text string"
LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}


def _make_licensed_file(name: str) -> str:
    comment = fill(
        LONGEST_TEMPLATES[name], 70, initial_indent="# ", subsequent_indent="# "
    )
    return f"#!/bin/sh\n# Copyright 2020 Nobody\n# All rights reserved.\n{comment}\n\n{generate_text(1, 500)}"


def _unit_vector(text: str) -> dict[str, float]:
    def extract_terms(content: str) -> list[str]:
        words = re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", content.lower())
        return [*words, *map(" ".join, pairwise(words))]

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in set(extract_terms(template))
    )
    weights = {
        term: (1 + math.log(count))
        * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
        for term, count in Counter(extract_terms(text)).items()
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def test_cosine_similarity_matches_reference(spark):
    texts = [
        "Code under the MIT License, mostly",
        LONGEST_TEMPLATES["GPL-2.0"][:250],
        f"{generate_text(0, 9)} the license",
    ]
    templates = [(name, _unit_vector(text)) for name, text in TEMPLATES]
    matches = collect_rows(
        match_templates(
            create_dataframe(
                spark, "key int, text string", enumerate([*texts, "", "zzz"])
            )
        )
    )
    assert len(matches) == len(texts)
    for key, name, similarity, _ in matches:
        vector = _unit_vector(texts[key])
        cosines = [
            (sum(vector.get(term, 0) * other[term] for term in other), license_id)
            for license_id, other in templates
        ]
        assert (pytest.approx(similarity), name) == max(
            cosines, key=lambda cosine: round(cosine[0], 9)
        )


def test_every_template_matches_its_own_license(spark):
    rows = [
        (name, f"{index}/LICENSE", text) for index, (name, text) in enumerate(TEMPLATES)
    ]
    rows += [
        (name, "script.sh", _make_licensed_file(name))
        for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0")
    ]
    assert_same_rows(
        with_licenses(create_dataframe(spark, SCHEMA, rows)).filter(
            "NOT license <=> repository"
        ),
        [],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_files_inherit_from_nearest_license_file_in_repository(spark, broadcast_bytes):
    notice = f"{generate_text(2, 200_000)}\nLicenced under CC BY-NC 4.0.\n{generate_text(3, 50)}"
    gpl_titled_text = (
        f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n{generate_text(4, 900)}"
    )
    files = [
        (
            "a",
            "LICENSE.md",
            f"MIT License\n\nCopyright (c) Nobody\n\n{fill(LONGEST_TEMPLATES['MIT'])}",
            "MIT",
            "LICENSE.md",
        ),
        ("a", "src/deep/down/x.py", "print()", "MIT", "LICENSE.md"),
        ("a", "src/deep/down/x.py", "print()", "MIT", "LICENSE.md"),
        ("a", "src/LICENSE", "ask us for a license", "MIT", "LICENSE.md"),
        (
            "a",
            "src/license.py",
            "# SPDX-License-Identifier: ISC",
            "ISC",
            "src/license.py",
        ),
        ("a", "lib/COPYING", gpl_titled_text, "GPL-2.0", "lib/COPYING"),
        ("a", "./lib//sub/y.c", None, "GPL-2.0", "lib/COPYING"),
        ("a", "lib/notes.txt", notice, "CC-BY-NC-4.0", "lib/notes.txt"),
        ("a", "library/z.c", "", "MIT", "LICENSE.md"),
        ("a", None, None, "MIT", "LICENSE.md"),
        ("b", "lib/y.c", "the licence to kill is in the usual place", None, None),
        (None, None, None, None, None),
    ]
    files_df = create_dataframe(spark, SCHEMA, [file[:3] for file in files]).selectExpr(
        "*", "1 AS license", "2 AS key", "3 AS row"
    )
    result = with_licenses(files_df, broadcast_bytes=broadcast_bytes)
    expected = [
        (
            path,
            name,
            source,
            "none" if name is None else "own" if source == path else "inherited",
            2,
            3,
        )
        for _, path, _, name, source in files
    ]
    assert_same_rows(
        result.select(
            "path", "license", "license_path", "license_origin", "key", "row"
        ),
        expected,
    )


def test_detects_notices_without_license_keyword(spark):
    notices = {
        "CC-BY-NC-4.0": "CC-BY-NC-4.0",
        "CC-BY-SA 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Distributed under the GNU GPLv3": "GPL-3.0",
    }
    files = [("LICENSE", LONGEST_TEMPLATES["MIT"], "MIT")]
    for index, (notice, name) in enumerate(notices.items()):
        files += [
            (f"{index}.txt", notice, name),
            (f"{index}/LICENSE", notice, name),
            (f"{index}/below", "", name),
        ]
    result = with_licenses(
        create_dataframe(spark, SCHEMA, [("a", path, text) for path, text, _ in files])
    )
    assert_same_rows(
        result.select("path", "license"), [(path, name) for path, _, name in files]
    )


@pytest.mark.parametrize("min_similarity", [0.3, 0.6, 1.0])
def test_scan_matches_exhaustive_scoring(spark, min_similarity):
    rng = random.Random(0)
    templates = [*TEMPLATES, ("LicenseRef-Open", "Für alle frei")]
    texts = []
    for _, template in templates:
        words = re.findall(r"\d+(?:\.\d+)*|\w+", template)
        texts += [
            " ".join(word for word in words if rng.random() < fraction)
            for fraction in (0.4, 0.7, 1)
        ]
    scored_df = match_templates(
        create_dataframe(spark, "key int, text string", enumerate(texts)), templates
    )
    expected = {
        str(key): name
        for key, name, similarity, _ in collect_rows(scored_df)
        if similarity >= min_similarity
    }
    files_df = create_dataframe(
        spark, SCHEMA, [("a", str(key), text) for key, text in enumerate(texts)]
    )
    result = with_licenses(
        files_df, templates=templates, min_similarity=min_similarity
    ).filter("license IS NOT NULL")
    assert dict(collect_rows(result.select("path", "license"))) == expected


def test_detects_wrapped_headers_at_any_position(spark):
    before, after, rows = fill(generate_text(5, 900)), fill(generate_text(6, 900)), []
    for name in (
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MIT",
        "MPL-2.0",
    ):
        header = f"Copyright 2020 Nobody\nAll rights reserved.\n\n{fill(LONGEST_TEMPLATES[name])}"
        paragraphs = "\n\n".join(
            map(fill, re.split(r"(?<=[a-z][.:]) (?=[A-Z])", LONGEST_TEMPLATES[name]))
        )
        layouts = {
            "alone.txt": header,
            "unbroken.txt": f"{before}\n{fill(LONGEST_TEMPLATES[name])}\n{after}",
            "paragraphs.txt": f"{before}\n\nAll rights reserved.\n\n{paragraphs}\n\n{after}".replace(
                "\n", "\r\n"
            ),
            "docstring.py": f'# All rights reserved.\n"""{header}"""\n{after}',
            "late.py": f"{before}\n{indent(header, '# ', bool)}\n{after}",
            "page.php": f"<?php\n/*\n{indent(paragraphs, ' * ', bool)}\n */\n{after}",
            "data.xml": f'<?xml version="1.0"?>\n<!-- {header} -->\n{after}',
        }
        rows += [(name, *layout) for layout in layouts.items()]
    result = with_licenses(create_dataframe(spark, SCHEMA, rows)).select(
        "repository", "path", "license"
    )
    assert_same_rows(result, [(name, path, name) for name, path, _ in rows])


def test_sentences_are_scored_and_copyright_notice_does_not_mask_license(spark):
    copyright_notice = "Copyright 2020 The Authors of Nothing Much and Nobody Else. All rights reserved."
    license_reference = "Licensed under the MIT License. See LICENSE in the project root for license information."
    wrapped_notice = "This work is licensed under the Creative Commons\nAttribution-NonCommercial 4.0 International License."
    files = [
        ("a", "LICENSE", LONGEST_TEMPLATES["ISC"], "ISC", "own"),
        (
            "a",
            "pointer.cs",
            f"// {copyright_notice}\n// {license_reference}",
            "MIT",
            "own",
        ),
        (
            "a",
            "story.txt",
            f"{generate_text(7, 90)}. Licensed under CC BY-SA 4.0. {generate_text(8, 90)}",
            "CC-BY-SA-4.0",
            "own",
        ),
        (
            "a",
            "wrapped.txt",
            f"{generate_text(7, 90)}.\n{wrapped_notice} {generate_text(8, 90)}",
            "CC-BY-NC-4.0",
            "own",
        ),
        (
            "a",
            "README.md",
            f"{generate_text(7, 90)}\n\n## License\n\nMIT\n",
            "MIT",
            "own",
        ),
        (
            "a",
            "german.txt",
            "Mit oder ohne? Mit. MIT! Dann komm doch\nmit.",
            "ISC",
            "inherited",
        ),
        ("a", "formula.go", f"// {copyright_notice}", "ISC", "inherited"),
        (
            "a",
            "reserved.txt",
            f"{generate_text(9, 90)}\nAll rights reserved.",
            "LicenseRef-Proprietary",
            "own",
        ),
        ("a", "closed/LICENSE", copyright_notice, "LicenseRef-Proprietary", "own"),
        ("b", "alone.go", f"// {copyright_notice}", "LicenseRef-Proprietary", "own"),
    ]
    result = with_licenses(
        create_dataframe(spark, SCHEMA, [file[:3] for file in files])
    )
    assert_same_rows(
        result.select("path", "license", "license_origin"),
        [(file[1], *file[3:]) for file in files],
    )


def test_empty_input(spark):
    assert_same_rows(with_licenses(create_dataframe(spark, SCHEMA, [])), [])
