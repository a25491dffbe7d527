"""Test winnowing-based line deduplication against a brute-force sequential scan."""

from random import Random

import pytest

from sparklingo.llm import queries
from sparklingo.llm.line_dedup import drop_repeated_lines
from tests.frames import make_df, collect_rows, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    with_conflicting_columns,
    write_table,
)


def reference_line_dedup(
    texts: list, min_lines: int, min_chars: int
) -> list[str | None]:
    seen, cleaned = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            line.strip(" \t\v\f\r") for line in lines if line.strip(" \t\v\f\r")
        ]
        duplicate_indices = set()
        for start in range(len(non_blank)):
            for stop in range(
                start + 1, min(start + min_lines + 2, len(non_blank)) + 1
            ):
                run = tuple(non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    duplicate_indices.update(range(start, stop))
                seen.add(run)
        retained_lines, non_blank_index = [], -1
        for line in lines:
            non_blank_index += bool(line.strip(" \t\v\f\r"))
            retained_lines += [line] * (non_blank_index not in duplicate_indices)
        cleaned.append(text and "\n".join(retained_lines))
    return cleaned


def test_corpus_line_dedup_matches_reference(spark, corpus_dir, corpus):
    texts = [row["text"] for row in sorted(corpus, key=lambda row: row["doc_id"])]
    actual = values(
        queries.documents_without_repeated_lines(spark, corpus_dir), "text", by="doc_id"
    )
    assert actual == reference_line_dedup(texts, 3, 200) != texts


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 200), (5, 9), (1, 1)])
def test_removes_all_duplicate_runs_with_few_distinct_lines(
    spark, min_lines, min_chars
):
    rng = Random(min_lines)
    lines = [*"aaaabcdefg", " a\r", "long", "a long line", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(map(str, [*range(3000), *range(10, 2000)])),
    ]
    deduped_df = drop_repeated_lines(documents(spark, texts), min_lines, min_chars)
    assert values(deduped_df, "text", by="doc_id") == reference_line_dedup(
        texts, min_lines, min_chars
    )


def test_keeps_short_boilerplate_line_only_in_first_document(spark, tmp_path):
    texts = [f"opening {i}\nAll rights reserved.\nending {i}" for i in range(50)]
    data_dir = write_table(tmp_path, "documents", doc_id=list(range(50)), text=texts)
    actual = values(
        queries.documents_without_repeated_lines(spark, data_dir), "text", by="doc_id"
    )
    assert actual == [texts[0], *(f"opening {i}\nending {i}" for i in range(1, 50))]


def test_removes_lines_by_document_frequency_along_with_duplicate_runs(spark):
    rows = [(None, "menu"), (1, "menu\nrare\nx\nmenu\nrare"), (2, "rare"), (2, "rare")]
    rows += [(3, "a\nb\nc\ny"), (4, " menu\r\n\nz\na\nb\nc"), (5, None), (6, "")]
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    actual = collect_rows(drop_repeated_lines(df, min_documents=3).orderBy("doc_id"))
    expected = ["", "menu\nrare\nx\nrare", "rare", "rare", "a\nb\nc\ny", "z", None, ""]
    assert [row["text"] for row in actual] == expected
    assert actual[5]["removed_lines"] == [0, 1, 3, 4, 5] and has_conflicting_columns(
        actual
    )


def test_null_ids_rank_last_and_duplicate_rows_count_once(spark):
    rows = [(None, "a\nb\nc"), (5, "a\nb\nc"), (5, "a\nb\nc"), (6, "x\na\n\nb\nc\ny")]
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    actual = collect_rows(drop_repeated_lines(df).orderBy("doc_id"))
    assert [row["text"] for row in actual] == ["", "a\nb\nc", "a\nb\nc", "x\ny"]
    assert [row["removed_lines"] for row in actual] == [[0, 1, 2], [], [], [1, 2, 3, 4]]
    assert has_conflicting_columns(actual) and list(actual[0]) == [
        *df.columns,
        "removed_lines",
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
