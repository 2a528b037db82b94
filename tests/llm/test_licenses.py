"""Tests for license matching and inheritance. All projects and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from millweir.llm.license_texts import (
    LICENSE_TEXTS,
    LICENSE_TITLES,
    VARIANT_OF,
    full_texts,
)
from millweir.llm.licenses import read_templates, scan_licenses
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import assert_rows, create_df

FILE_SCHEMA = "doc_id bigint, path string, text string"


def make_license_header(license_id, comment_prefix="# "):
    notice = textwrap.fill(" ".join(LICENSE_TEXTS[license_id].split()), 70)
    return (
        textwrap.indent(f"Copyright (c) 2031 Vexa Orn\n{notice}\n", comment_prefix)
        + "\nimport this\n"
    )


def test_file_notice_takes_precedence_over_nearest_license_file(spark, no_broadcast):
    mit = ("MIT", "a/LICENSE")
    gpl = ("GPL-2.0", "a/lib/COPYING.txt")
    unknown = (None, "a/odd/LICENSE.md")
    cases = [
        (
            "a/LICENSE",
            f"MIT License\n\nCopyright 2031 Ilvo Lund\n{LICENSE_TEXTS['MIT']}",
            *mit,
            "own",
        ),
        ("a/main.py", "print('no notice')", *mit, "inherited"),
        ("a/main.py", "print('no notice')", *mit, "inherited"),
        ("/a//deep/./er/x.py", None, *mit, "inherited"),
        (
            "a/license.py",
            "You need a driving licence and a fishing permission.",
            *mit,
            "inherited",
        ),
        ("a/library/x.py", "", *mit, "inherited"),
        ("a/lib/COPYING.txt", LICENSE_TEXTS["GPL-2.0"].upper(), *gpl, "own"),
        ("a/lib/sub/x.c", "int x;", *gpl, "inherited"),
        (
            "a/lib/y.c",
            make_license_header("GPL-3.0", " * "),
            "GPL-3.0",
            "a/lib/y.c",
            "own",
        ),
        (
            "a/lib/z.py",
            make_license_header("Apache-2.0"),
            "Apache-2.0",
            "a/lib/z.py",
            "own",
        ),
        (
            "a/two.go",
            make_license_header("BSD-2-Clause", "// "),
            "BSD-2-Clause",
            "a/two.go",
            "own",
        ),
        (
            "a/three.go",
            make_license_header("BSD-3-Clause", "// "),
            "BSD-3-Clause",
            "a/three.go",
            "own",
        ),
        (
            "a/odd/LICENSE.md",
            "Ask us before you touch any of it.",
            *unknown,
            "unrecognised",
        ),
        ("a/odd/x.py", "", *unknown, "unrecognised"),
        (
            "b/x.rs",
            "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
            "MPL-2.0",
            "b/x.rs",
            "own",
        ),
        (
            "b/book",
            "Some line.\n" * 200_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "b/book",
            "own",
        ),
        ("b/x.py", "pass", None, None, "none"),
        ("", "pass", None, None, "none"),
        (None, None, None, None, "none"),
        (None, "Released under the MIT License.", "MIT", None, "own"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_df(spark, [(None, *case[:2]) for case in cases], FILE_SCHEMA)
        )
    )
    assert_rows(
        scanned_df.select("path", "license", "declared_in", "origin"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_wrapped_headers_without_comment_prefixes_match_in_full(spark):
    # The text surrounding the headers is synthetic.
    filler = textwrap.fill(generate_prose(random.Random(23), 1_500), 80)
    layouts = [
        '"""{0}"""\n{1}',
        "/*\n{0}\n*/\n{1}",
        "{1}\n<!--\n{0}\n-->\n{1}",
        "{1}\n\n{0}\n\n{1}\nAsk permission.",
    ]
    cases = [
        (
            license_id,
            layout.format(textwrap.fill(" ".join(text.split()), width), filler),
        )
        for license_id, text in LICENSE_TEXTS.items()
        for layout in layouts
        for width in (70, 76, 80)
    ]
    scanned_df = scan_licenses(documents(spark, [text for _, text in cases]))
    expected = [
        (doc_id, license_id, 1.0) for doc_id, (license_id, _) in enumerate(cases)
    ]
    assert_rows(scanned_df.select("doc_id", "license", "similarity"), expected)


def test_detects_multi_paragraph_and_inline_notices(spark):
    # The text surrounding the notices is synthetic.
    filler = textwrap.fill(generate_prose(random.Random(24), 5_000), 80)
    clauses = re.split(
        r" (?=\d\. |THIS SOFTWARE)", " ".join(LICENSE_TEXTS["BSD-3-Clause"].split())
    )
    bsd = [
        "Copyright 2031 Vexa Orn\nAll rights reserved.",
        *map(textwrap.fill, clauses),
    ]
    cases = [
        (
            "BSD-3-Clause",
            "\n\n".join([*bsd, filler, filler, filler, "Ask permission."]),
        ),
        ("BSD-3-Clause", "\n".join([filler, *bsd, filler, "Ask permission."])),
        ("MIT", f"{filler}\nReleased under the MIT License.\n{filler}"),
        (
            None,
            f"You need our permission to run this. {filler}\n\n{bsd[-1]}\n\n{bsd[1]} {' '.join(filler.split())}",
        ),
        (None, f"{filler}\n\nreserved\n\nAsk permission."),
    ]
    scanned_df = scan_licenses(documents(spark, [text for _, text in cases]))
    assert_rows(
        scanned_df.select("doc_id", "license"),
        enumerate(license_id for license_id, _ in cases),
    )


def test_uses_tf_idf_cosine_similarity_and_breaks_ties_by_name(spark, tmp_path):
    templates = {
        "A": "use it freely, use it often",
        "B": "never use it",
        "C": "never use it",
    }
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(4 / (count + 1)) for term, count in doc_freq.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notices = {"A": "please use it freely freely", "B": "never ever use it"}
    files_df = create_df(
        spark,
        [(0, f"{name}/LICENSE", text) for name, text in notices.items()],
        FILE_SCHEMA,
    )
    for row in scan_licenses(files_df, read_templates(spark, str(tmp_path))).collect():
        notice_vec, template_vec = vectorize(notices[row.path[0]]), vectorize(
            templates[row.path[0]]
        )
        assert row.license == row.path[0]
        assert row.similarity == pytest.approx(
            sum(
                weight * template_vec.get(term, 0)
                for term, weight in notice_vec.items()
            )
        )


def test_long_license_files_match_by_body_and_title_unless_version_is_unknown(spark):
    titles = {
        "\n     Apache License\n   Version 2.0, January 2004": "Apache-2.0",
        "Copyright 2031 Vexa Orn\n\nApache License\nVersion 2.0, January 2004": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\r\n  Version 2, June 1991\r": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0",
        "Mozilla Public License Version 2.0\n=====": "MPL-2.0",
        "Attribution-NonCommercial-ShareAlike 4.0 International\n\n=====": "CC-BY-NC-SA-4.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 1, February 1989": None,
        "Our own terms\n\nRead them.\nApache License\nVersion 2.0, January 2004": None,
    }
    # Strip the original title from each text. Unknown licenses get a synthetic body.
    bodies = {
        license_id: text.strip().split("\n", 3)[3]
        for license_id, text in full_texts().items()
    }
    bodies[None] = generate_prose(random.Random(20), 3_000)
    license_files = [
        (
            None,
            f"{i}/LICENSE",
            f"{title}\n\n{bodies[license_id] if license_id in bodies else bodies[VARIANT_OF[license_id]]}",
        )
        for i, (title, license_id) in enumerate(titles.items())
    ]
    source_files = [(i, f"{i}/src/x.py", "pass") for i in range(len(titles))]
    scanned_df = scan_licenses(
        create_df(spark, license_files + source_files, FILE_SCHEMA)
    ).dropna(subset="doc_id")
    assert_rows(scanned_df.select("doc_id", "license"), enumerate(titles.values()))


def test_full_license_text_takes_precedence_over_title(spark):
    # The unrelated body and the preface are synthetic.
    unrelated_body = generate_prose(random.Random(21), 3_000)
    preface = "Vexa Tools\n\nRead this first.\n\n"
    texts = full_texts()
    cases = [
        *texts.items(),
        *(
            (None, f"{title}\n=====\n{unrelated_body}")
            for title in LICENSE_TITLES.values()
        ),
        ("Apache-2.0", preface + texts["Apache-2.0"]),
        ("MPL-2.0", f"{LICENSE_TITLES['Apache-2.0']}\n=====\n{texts['MPL-2.0']}"),
        (None, preface + texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")),
        (None, None),
    ]
    files_df = create_df(
        spark,
        [(doc_id, f"{doc_id}/LICENSE", text) for doc_id, (_, text) in enumerate(cases)],
        FILE_SCHEMA,
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        enumerate(license_id for license_id, _ in cases),
    )


def test_license_file_matching_only_a_disclaimer_is_unrecognised(spark):
    disclaimer = LICENSE_TEXTS["MIT"][
        LICENSE_TEXTS["MIT"].index("THE SOFTWARE IS PROVIDED") :
    ]
    license_text = f"Nobody but our customers may run this. {generate_prose(random.Random(22), 400)}\n{disclaimer}"
    scanned_df = scan_licenses(
        create_df(spark, [(0, "a/LICENSE", license_text)], FILE_SCHEMA)
    )
    assert_rows(scanned_df.select("license", "origin"), [(None, "unrecognised")])


def test_documents_without_paths_do_not_inherit_licenses(spark):
    scanned_df = scan_licenses(
        documents(spark, ["Released under the MIT License.", "pass"])
    )
    assert_rows(
        scanned_df.select("doc_id", "license", "origin"),
        [(0, "MIT", "own"), (1, None, "none")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(scan_licenses(create_df(spark, [], FILE_SCHEMA)), [])
