"""Test line deduplication against brute-force pairwise edit distances."""

import os
import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.texts import get_texts_by_id, documents, make_edge_case_rows, random_text
from waybill.llm.line_dedup import drop_repeated_lines, repeated_lines


def distance(a: str, b: str, max_edits: int) -> int:
    """Return the edit distance if it is within max_edits, otherwise some value above max_edits."""
    prefix_len = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits):
        return len(a) + len(b)
    return 1 + min(
        distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force(rows, max_edits):
    first_seen = {}
    for doc_id, text in get_texts_by_id(rows).items():
        for line_no, line in enumerate(
            line.strip(" \t\x0b\x0c\r") for line in text.split("\n")
        ):
            if line in first_seen:
                yield doc_id, line_no, *first_seen[line], 0
            elif line:
                candidates = [
                    (*location, distance(line, other, max_edits))
                    for other, location in first_seen.items()
                ]
                yield from [
                    (doc_id, line_no, *candidate)
                    for candidate in candidates
                    if candidate[2] <= max_edits
                ][:1]
                first_seen[line] = doc_id, line_no


def add_typos(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits, longest", [(0, 12), (1, 70), (2, 12)])
def test_repeated_lines_match_brute_force(spark, max_edits, longest):
    rng = random.Random(5)
    base_lines = [random_text(rng, 40)[:size] for size in range(1, longest)] + [
        "a" * 16,
        "ab" * 8,
    ]
    lines = [
        add_typos(rng, base, rng.randint(0, 2)) for base in base_lines for _ in range(8)
    ]
    lines += [f"page {chr(0x4E00 + n)} of many" for n in range(60)] + [
        " menu\r",
        "menu",
        "",
    ] * 20
    if max_edits == 1:
        long_line = random_text(rng, 15_000)
        lines += [long_line[:pos] + "#" + long_line[pos:] for pos in (7, 7, 60_001)] + [
            long_line
        ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)] + make_edge_case_rows(100)
    assert_rows_equal(
        repeated_lines(documents(spark, rows), max_edits), brute_force(rows, max_edits)
    )


def test_removes_duplicate_lines_and_preserves_other_data(spark):
    rows = [
        (1, "Home page\nfirst\n\nfirst"),
        (2, "second\n\nHome page.\r\nlast\n"),
        (3, "first"),
    ]
    docs = documents(spark, rows + [(4, None), (5, ""), (5, ""), (None, "no id")])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "removed_lines"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "removed_lines", "line_no"),
        [
            (1, "Home page\nfirst\n", [3], "extra"),
            (2, "second\n\nlast\n", [2], "extra"),
            (3, "", [0], "extra"),
            (4, None, [], "extra"),
            (5, "", [], "extra"),
        ],
    )


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
