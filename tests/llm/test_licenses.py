"""Test license detection on handwritten examples. All names and years are fictitious."""

import hashlib
import textwrap

from tests.compare import assert_rows_equal, get_query_plan
from tests.llm.texts import documents, make_edge_case_rows, table
from waybill.llm.license_texts import LICENSE_TEXTS, common_licenses
from waybill.llm.licenses import scan_licenses

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
RESERVED = "LicenseRef-All-Rights-Reserved"
CASES = [
    (f"MIT License\r\n\r\nCopyright (c) 2021 Ada Example\r\n{MIT}", "MIT", ["MIT"]),
    (textwrap.indent(textwrap.fill(MIT.upper(), 20), " * "), "MIT", ["MIT"]),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT", ["MIT"]),
    (
        f"# © 1999 Example\n# All rights reserved.{BSD}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (BSD.replace("1.", "(a)").replace("2.", "*"), "BSD-3-Clause", ["BSD-3-Clause"]),
    (BSD.replace("holder", "owner"), "BSD-3-Clause", ["BSD-3-Clause"]),
    (
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"),
        "Apache-2.0",
        ["Apache-2.0"],
    ),
    (MIT + "The Software shall not be sold.", None, []),
    (MIT.replace("free of charge", "for a fee"), None, []),
    ("Not released under the MIT License.", None, []),
    ("Licensed under CC BY-NC 3.0.", None, []),
    (
        "text\nlicenced under cc by-nc 4.0\nAll rights reserved.",
        None,
        ["CC-BY-NC-4.0", RESERVED],
    ),
    ("long " * 200_000 + "\nReleased under the MIT License." * 2, None, ["MIT"]),
]


def test_license_matching_tolerates_only_cosmetic_changes(spark):
    result_df = scan_licenses(
        documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert_rows_equal(result_df.select("doc_id", "license", "licenses"), expected)
    assert "Python" not in get_query_plan(
        result_df
    ) and "BroadcastHashJoin" in get_query_plan(result_df)


def test_detects_all_known_license_variants(spark):
    names, texts = zip(*common_licenses())
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert_rows_equal(result_df.select("doc_id", "license"), enumerate(names))


def test_custom_licenses_and_edge_case_rows(spark):
    licenses = [("b", "The greater text."), ("a", "THE GREATER TEXT")]
    licenses += [(None, "x"), ("c", None), ("d", "!")]
    licenses = table(spark, licenses, "license string, text string")
    result_df = scan_licenses(
        documents(spark, make_edge_case_rows(0)), licenses
    ).filter("doc_id != 3")
    empty_hash, license_hash = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"thegreatertext")
    )
    assert_rows_equal(
        result_df,
        [*[(n, empty_hash, None, []) for n in range(3)], (4, license_hash, "a", ["a"])],
    )
    assert scan_licenses(documents(spark, []), licenses).isEmpty()
