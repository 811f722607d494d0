"""Tests for licence detection. All copyright holders named here are fictional."""

import textwrap
from importlib import resources

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import stored, tuples
from thermogate.llm.__main__ import main
from thermogate.llm.license_texts import FULL_TEXTS
from thermogate.llm.licenses import scan_licenses

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def test_matches_license_variants_but_not_altered_terms(spark):
    british_mit = MIT.replace("sublicense", "sub-licence").replace(
        "COPYRIGHT HOLDERS", "Copyright\nOwners"
    )
    bulleted_bsd = (
        BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "- ")
        .replace(" and ", " & ")
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2031 Nobody Ltd\n\n{MIT}\n",
            ["MIT"],
            True,
        ),
        (
            "© 1999 Someone\r\n" + british_mit.replace("\n", "\r\n").replace('"', "”"),
            ["MIT"],
            True,
        ),
        (
            textwrap.indent(
                textwrap.fill(MIT.upper(), 9, break_long_words=False), " * "
            ),
            ["MIT"],
            True,
        ),
        (
            f"Copyright 2020-2024, A. Person\nAll rights reserved.\n\n{bulleted_bsd}",
            ["BSD-3-Clause"],
            True,
        ),
        (FULL_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"], True),
        (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), ["Apache-2.0"], True),
        (
            f"{random_text(50, 1)}\n\n{FULL_TEXTS['MPL-2.0']}\n\n{random_text(50, 2)}",
            ["MPL-2.0"],
            False,
        ),
        (
            f"Licenced under CC BY-NC 4.0\n{random_text(9, 3)}\n# SPDX-License-Identifier: ISC",
            ["CC-BY-NC-4.0", "ISC"],
            False,
        ),
        (
            f"{random_text(9, 4)}\nAll rights reserved.",
            ["LicenseRef-all-rights-reserved"],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        ("This is not released under the MIT License.", [], False),
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, [text for text, *_ in cases]))
    )
    assert [
        (actual[n]["licenses"], actual[n]["is_license_text"]) for n in sorted(actual)
    ] == [c[1:] for c in cases]
    assert actual[1]["digest"] == actual[2]["digest"] != actual[9]["digest"]


def test_detects_full_text_of_long_licenses(spark):
    def read_license(name):
        return (
            resources.files("thermogate.llm")
            .joinpath("long_licenses", f"{name}.txt")
            .read_text("utf-8")
        )

    single_id_licenses = ("Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0", "MPL-2.0")
    gnu_licenses = (
        "GFDL-1.2",
        "GFDL-1.3",
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
    )
    apache_text = read_license("Apache-2.0")
    cases = [(read_license(name), [name], True) for name in single_id_licenses]
    cases += [
        (read_license(name), [f"{name}-only", f"{name}-or-later"], True)
        for name in gnu_licenses
    ]
    cases += [
        # Lines are also matched individually, and the MPL-1.1 exhibit contains the line "All Rights Reserved".
        (read_license("MPL-1.1"), ["LicenseRef-all-rights-reserved", "MPL-1.1"], True),
        (
            apache_text.replace("[yyyy] [name of copyright owner]", "2031 Nobody Ltd"),
            ["Apache-2.0"],
            True,
        ),
        (
            textwrap.indent(apache_text.partition("APPENDIX")[0], "# "),
            ["Apache-2.0"],
            True,
        ),
        # This modified licence is fictional and exists only for this test.
        (apache_text.replace("irrevocable", "revocable"), [], False),
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, [text for text, *_ in cases]))
    )
    misclassified = [
        n
        for n, case in enumerate(cases)
        if (actual[n]["licenses"], actual[n]["is_license_text"]) != case[1:]
    ]
    assert (
        not misclassified
    ), f"{len(misclassified)} of {len(cases)} texts are misjudged"


def test_handles_edge_cases_with_custom_license_table(spark_at_scale):
    license_rows = [
        ("X", "x"),
        ("Y", "X!"),
        ("X", "x"),
        ("Blank", " "),
        ("Null", None),
        (None, "y"),
    ]
    licenses_df = spark_at_scale.createDataFrame(
        license_rows, "license string, text string"
    )
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    actual = scan_licenses(
        documents(spark_at_scale, [*EDGE_CASE_TEXTS, "x", "x"], ids, clashing=True),
        licenses_df,
    )
    licenses_by_id = {
        doc_id: row["licenses"] for doc_id, row in collect_by_id(actual).items()
    }
    assert licenses_by_id == dict.fromkeys(ids, []) | {3: ["X", "Y"], None: ["X", "Y"]}
    assert tuples(scan_licenses(documents(spark_at_scale, []), licenses_df)) == []


def test_cli_job_detects_all_license_notices(spark, data_dir, out_dir):
    main(["license_scan", "--data", data_dir, "--result", out_dir])
    actual = {
        doc_id: bool(row["licenses"])
        for doc_id, row in collect_by_id(spark.read.parquet(out_dir)).items()
    }
    texts = {
        row["doc_id"]: row["text"].lower() for row in stored(data_dir, "documents")
    }
    assert any(actual.values())
    assert actual == {
        doc_id: "license" in text or "rights reserved" in text
        for doc_id, text in texts.items()
    }
