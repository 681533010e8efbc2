"""Test line deduplication against brute-force pairwise edit distances."""

import random

import duckdb
import pytest

from flightlag.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    book,
    collect_by_id,
    make_corpus,
    make_dirty_corpus,
)


def add_typos(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.choice([0, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def reference_line_dedup(texts, max_edits, min_length):
    seen, results = [], {}
    # DuckDB's levenshtein compares bytes, so map each character to a single byte first.
    characters = sorted(set("".join(filter(None, texts))))
    single_byte_map = {
        ord(character): ord("0") + i for i, character in enumerate(characters)
    }
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in (text or "").split("\n"):
            candidates = [
                other for other in seen if min(len(line), len(other)) >= min_length
            ]
            distance_sql = "SELECT list_transform($near::VARCHAR[], lambda x: levenshtein(x, $line))"
            params = {
                "near": [other.translate(single_byte_map) for other in candidates],
                "line": line.translate(single_byte_map),
            }
            min_distance = min(
                duckdb.execute(distance_sql, params).fetchone()[0], default=99
            )
            is_blank = not line.strip(" \t\r")
            if is_blank or not (line in seen or min_distance <= max_edits):
                retained_lines.append(line)
            if not is_blank:
                seen.append(line)
        results[doc_id] = (
            text and "\n".join(retained_lines),
            (text or "").count("\n") + 1 - len(retained_lines),
        )
    return results


@pytest.mark.parametrize(
    ("max_edits", "min_length"), [(0, 0), (1, 0), (1, 10), (2, 0), (2, 10)]
)
def test_drops_lines_within_max_edits_of_an_earlier_line(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("abé ", k=length))
        for length in (3, 9, 11, 30, 49, 51, 53, 55, 70, 120)
    ]
    lines += ["a" * 60, "ab" * 30, "", " "]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(lines), rng.randint(0, 4))
            for _ in range(rng.randint(1, 7))
        )
        for _ in range(70)
    ] + EDGE_CASE_TEXTS
    deduped_df = drop_duplicate_lines(
        make_corpus(spark, texts), max_edits=max_edits, min_length=min_length
    )
    expected = reference_line_dedup(texts, max_edits, min_length)
    assert collect_by_id(deduped_df, "text", "n_lines_removed") == expected


def test_duplicate_lines_report_their_source_including_long_documents(spark):
    last_line = book().rpartition("\n")[2]
    texts = [
        "Page 1234",
        book(),
        f"Page 1235\n{last_line}!",
        "Page 1235\nPage 99\nPage 99",
    ]
    duplicates = sorted(find_duplicate_lines(make_corpus(spark, texts)).collect())
    assert duplicates == [(2, 0, 0), (2, 1, 1), (3, 0, 2), (3, 2, 3)]


def test_handles_dirty_and_empty_input(spark):
    long_line = "é" * 100_000
    texts = [f"ka\n{long_line}", f"{long_line}!\nlo\nka", None]
    conflicting_columns = ["line", "_word", "_bits", "n_lines_removed"]
    deduped_df = drop_duplicate_lines(
        make_dirty_corpus(make_corpus(spark, texts), *conflicting_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_columns]
    assert collect_by_id(deduped_df, "text", "n_lines_removed") == {
        0: (texts[0], 0),
        1: ("lo", 2),
        2: (None, 0),
    }
    assert drop_duplicate_lines(make_corpus(spark, [])).isEmpty()
