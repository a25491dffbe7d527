"""Tests that compare the column expressions with Python's built-in string operations."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparklingo.functions import cleanup, names, overlap, prompts, text
from tests import plain
from tests.frames import make_df, get_query_plan, make_text_df, values
from tests.plain import EDGE_CASE_TEXTS

TEXT = "text"
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def map_non_null(function, cells=EDGE_CASE_TEXTS):
    return [None if cell is None else function(cell) for cell in cells]


def test_whitespace_matches_python_isspace(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    ]
    assert list(text.WHITE_SPACE) == spaces
    unicode_df = make_text_df(
        spark, ["".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)]))]
    )
    assert values(unicode_df, F.regexp_replace(TEXT, text.NON_SPACE, "")) == [
        text.WHITE_SPACE
    ]
    assert values(unicode_df, F.regexp_count(TEXT, F.lit(text.SPACE))) == [len(spaces)]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.strip, map_non_null(str.strip)),
        (text.words, map_non_null(str.split)),
        (text.word_count, map_non_null(lambda cell: len(cell.split()))),
        (text.has_content, [plain.has_content(cell) for cell in EDGE_CASE_TEXTS]),
        (cleanup.clean_output, map_non_null(plain.clean)),
    ],
)
def test_text_functions_match_python(spark, function, expected):
    assert (
        values(make_text_df(spark, EDGE_CASE_TEXTS), function(F.col(TEXT))) == expected
    )


def test_pieces_splits_text_losslessly_by_word_count(spark):
    cells = [cell for cell in EDGE_CASE_TEXTS if plain.has_content(cell)] + [
        " a " * 50_000
    ]
    for cell, pieces in zip(
        cells, values(make_text_df(spark, cells), text.pieces(F.col(TEXT), 2))
    ):
        assert "".join(pieces) == cell
        assert all(len(piece.split()) == 2 for piece in pieces[:-1])
        assert len(pieces[-1].split()) in (1, 2)
        assert not any(piece[0].isspace() for piece in pieces[1:])


def test_strip_echo_removes_text_through_first_literal_match(spark):
    cases = [
        ("Hello", 'pre """Hello"""\n### Response: Xin chào', "### Response: Xin chào"),
        ("Hello", " hello Xin chào\n", "hello Xin chào"),
        ("42", '"""42"""\n### Response:42', "### Response:42"),
        ("a.b*", "axb a.b* ok", "ok"),
        ("\U0001f600x", "\U0001f600 \U0001f600x fin", "fin"),
        ("end", "the end", ""),
        ("", '""" ok """', "ok"),
        (None, '""""q""', '"q""'),
        ("x", None, None),
    ]
    df = make_df(spark, "needle string, raw string, expected string", cases)
    cleaned = cleanup.clean_output(cleanup.strip_echo(F.col("raw"), F.col("needle")))
    assert [row[0] for row in df.select(cleaned).collect()] == [
        case[2] for case in cases
    ]


def test_repair_removes_one_marker_or_leaked_prompt(spark):
    cases = {
        "### Response: a ### Response: b ": ("marker", "a ### Response: b"),
        "leak\n### Response:\xa0a\n### Response: b": ("prompt", "a\n### Response: b"),
        " ### Response: a ": ("none", " ### Response: a "),
        "### Response:": ("marker", ""),
    }
    repaired = values(
        make_text_df(spark, cases), cleanup.repair_translation(F.col(TEXT))
    )
    assert repaired == list(cases.values())


def test_built_in_prompt_inserts_cells_verbatim(spark):
    prompt = prompts.render_prompt(F.col(TEXT), "English", "Vietnamese")
    assert values(make_text_df(spark, EDGE_CASE_TEXTS), prompt) == map_non_null(
        plain.prompt
    )


def _render_braced_template(text, src, trg):
    return f"{{{text}}} {src}>{trg} {{TEXT}} $1 \\ %s {text}"


@pytest.mark.parametrize("as_template", [str, F.lit, lambda _: _render_braced_template])
def test_placeholders_are_substituted_only_in_template(spark, as_template):
    template = as_template(_render_braced_template("{text}", "{src}", "{trg}"))
    prompt = prompts.custom_prompt(F.col(TEXT), "{trg}{text}", "{src}{text}", template)
    expected = map_non_null(
        lambda cell: _render_braced_template(cell, "{trg}{text}", "{src}{text}")
    )
    assert values(make_text_df(spark, EDGE_CASE_TEXTS), prompt) == expected


def test_template_requires_text_placeholder(spark):
    with pytest.raises(ValueError, match="placeholder"):
        prompts.custom_prompt(F.col(TEXT), "a", "b", "From {src} to {trg}")


def test_prompts_and_cleanup_use_no_python_udfs(spark):
    prompt = prompts.render_prompt(F.col("id").cast("string"), "English", "French")
    cleaned = cleanup.clean_output(cleanup.strip_echo(prompt, prompt))
    assert "Python" not in get_query_plan(spark.range(3).select(cleaned))


def test_chunk_names_are_zero_padded_without_truncation(spark):
    df = make_df(spark, "id long", [(0,), (42,), (100000,), (2**63 - 1,)])
    name = names.chunk_name(F.col("id"))
    assert values(df, name) == [
        f"chunk_{chunk_no:05d}" for chunk_no in values(df, "id")
    ]
    assert values(df, names.parse_canonical_chunk_no(name)) == values(df, "id")


def test_non_canonical_chunk_names_parse_to_null(spark):
    invalid_names = [
        "chunk_3",
        "chunk_000003",
        "chunk_00003_old",
        "Chunk_00003",
        f"chunk_{2**63}",
        "",
    ]
    assert set(
        values(
            make_text_df(spark, invalid_names),
            names.parse_canonical_chunk_no(F.col(TEXT)),
        )
    ) == {None}


@few_examples
@given(st.lists(st.tuples(*[st.text("ab \U0001f600", max_size=200)] * 2), min_size=20))
def test_overlap_functions_match_reference_implementation(spark, pairs):
    left, right = F.col("a"), F.col("b")
    result_df = make_df(spark, "a string, b string", pairs).select(
        overlap.ngram_matches(left, right, 6),
        overlap.ngram_matches(text.words(left), text.words(right), 4),
        overlap.edit_distance(text.words(left), text.words(right)),
    )
    assert result_df.collect() == [
        (
            [plain.count_shared_ngrams(a, b, n) for n in range(1, 7)],
            [plain.count_shared_ngrams(a.split(), b.split(), n) for n in range(1, 5)],
            plain.edit_distance(a.split(), b.split()),
        )
        for a, b in pairs
    ]
