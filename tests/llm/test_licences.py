"""Test licence detection. All copyright holders are fictional."""

import textwrap

from pyspark.sql.functions import col

from lakegate.llm import queries
from lakegate.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    LICENCE_TEXTS,
    load_full_texts,
)
from lakegate.llm.licences import (
    load_builtin_licences,
    compute_licence_digests,
    scan_licences,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from tests.support import assert_rows, make_df

MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]


def test_matching_ignores_formatting_but_not_wording_changes(spark):
    cases = [
        (MIT.upper(), "MIT"),
        (
            "The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Jo Example\r\n\r\n" + MIT,
            "MIT",
        ),
        (textwrap.indent("© Example Ltd\n" + textwrap.fill(MIT, 31), " * "), "MIT"),
        (
            MIT.replace('"', "”")
            .replace("sublicense", "sub-licence")
            .replace(" and\n", " &\n"),
            "MIT",
        ),
        (
            "Copyright 1999 Example\nAll rights reserved.\n"
            + BSD.replace("HOLDER", "OWNER"),
            "BSD-3-Clause",
        ),
        (
            BSD.replace("1.", "*")
            .replace("2.", "(b)")
            .replace("COPYRIGHT", "\nCOPYRIGHT"),
            "BSD-3-Clause",
        ),
        (LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (MIT.replace("free of charge", "for a fee"), None),
        (MIT + " Not for commercial use.", None),
        (MIT[:-10], None),
    ]
    result_df = scan_licences(make_docs_df(spark, enumerate(text for text, _ in cases)))
    assert_rows(
        result_df.select("doc_id", "licence"),
        enumerate(licence for _, licence in cases),
    )


def test_matches_long_licences_on_full_text(spark):
    texts = load_full_texts()
    spdx_ids = (
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    )
    cases = [(texts[spdx_id], spdx_id) for spdx_id in spdx_ids] + [
        (texts["Apache-2.0"].partition("APPENDIX")[0], "Apache-2.0"),
        (
            texts["Apache-2.0"].replace(
                "[yyyy] [name of copyright owner]", "2031 Jo Example"
            ),
            "Apache-2.0",
        ),
        (texts["GPL-3.0-only"].partition("END OF TERMS")[0], "GPL-3.0-only"),
        # These modified and truncated licence texts are synthetic test data.
        (texts["Apache-2.0"].replace("irrevocable", "revocable"), None),
        (texts["MPL-2.0"][:8000], None),
    ]
    result_df = scan_licences(make_docs_df(spark, enumerate(text for text, _ in cases)))
    assert_rows(
        result_df.select("doc_id", "licence"),
        enumerate(licence for _, licence in cases),
    )


def test_matches_full_paragraphs_and_lines_but_not_inline_mentions(spark):
    rows = [
        (
            20,
            f"Some code.\n\n{MIT}\n\nMore code.\n// SPDX-License-Identifier: Apache-2.0",
        ),
        (
            21,
            "Text.\n" * 50_000
            + "This work is licenced under CC BY-SA 4.0!\nAll rights reserved.",
        ),
        (22, "It is not released under the MIT License."),
    ]
    expected = [
        (20, None, ["Apache-2.0", "MIT"]),
        (21, None, ["CC-BY-SA-4.0", ALL_RIGHTS_RESERVED]),
        (22, None, []),
    ]
    result_df = scan_licences(make_docs_df(spark, rows + EDGE_CASE_ROWS)).drop(
        "canonical_sha256"
    )
    assert_rows(
        result_df, expected + [(doc_id, None, []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_supports_custom_licence_catalogue(spark):
    custom_licences = [
        ("B", "Use at will."),
        ("A", "use AT will"),
        ("A", "Use at will!"),
        ("C", None),
        ("D", "..."),
        (None, "x"),
    ]
    docs_df = make_docs_df(spark, [(1, "Use, at will"), (2, MIT), (3, ""), (4, "x")])
    result_df = scan_licences(
        docs_df, make_df(spark, custom_licences, "licence string, text string")
    ).drop("canonical_sha256")
    assert_rows(
        result_df, [(1, "A", ["A", "B"]), (2, None, []), (3, None, []), (4, None, [])]
    )


def test_builtin_licence_digests_are_unique(spark):
    assert (
        compute_licence_digests(load_builtin_licences(spark))
        .groupBy("digest")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def test_detects_licence_notices_in_sample(spark, sample_dir, sample_rows):
    notices = {
        "Apache-2.0": "licensed under the apache license, version 2.0.",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0.",
        "GPL-3.0-only": "this work is licensed under the gnu general public license, version 3.",
        ALL_RIGHTS_RESERVED: "all rights reserved.",
        "MIT": "released under the mit license.",
    }
    expected = [
        (
            doc_id,
            [
                licence
                for licence, notice in notices.items()
                if notice in text.lower().split("\n")
            ],
        )
        for doc_id, text in sample_rows
    ]
    assert_rows(
        queries.licence_scan(spark, sample_dir).select("doc_id", "licences"), expected
    )
