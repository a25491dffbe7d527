"""DuckDB SQL fragments shared by the reference queries that compute expected results.

This module imports nothing from the Spark code, so the reference queries verify it independently.
"""

from __future__ import annotations

# The 29 whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TRIPLE_QUOTES = '\'"""\''

NUMBERED_ROWS = """(
    SELECT *, position // 20 AS chunk_no FROM (
        SELECT *,
            row_number() OVER (PARTITION BY dataset, config, split ORDER BY row_id) - 1 AS position
        FROM dataset_rows))"""

TRAIN_ROWS = (
    f"(SELECT * FROM {NUMBERED_ROWS} WHERE config = 'default' AND split = 'train')"
)

EDITED_ROWS = """(
    SELECT * FROM dataset_rows ANTI JOIN row_edits USING (row_id)
    UNION ALL SELECT * EXCLUDE (removed) FROM row_edits WHERE NOT removed)"""

CELLS = """(
    SELECT row_id, dataset, config, split, 'problem' AS column_name, problem AS cell
    FROM dataset_rows
    UNION ALL SELECT row_id, dataset, config, split, 'solution', solution FROM dataset_rows)"""

SAVED_CELLS = """(
    SELECT folder_id, row_no, row_id, 'problem' AS column_name, problem AS cell,
        problem_translated AS translation
    FROM chunk_rows
    UNION ALL
    SELECT folder_id, row_no, row_id, 'solution', solution, solution_translated FROM chunk_rows)"""

# Joins a run (alias r) to the dataset rows (alias d) of its requested split.
RUN_ROW_JOIN_CONDITION = """(
    d.dataset = r.dataset AND d.config = 'default' AND d.split = coalesce(r.subset, 'train'))"""

QUANTIZATION = (
    "CASE WHEN use_8bit THEN '8bit' WHEN use_4bit THEN '4bit' ELSE 'none' END"
)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"regexp_full_match({text}, '[{WHITESPACE_CHARS}]*')"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def clean(text: str) -> str:
    return strip(f"replace({text}, {TRIPLE_QUOTES}, '')")


def substring_after(text: str, needle: str) -> str:
    return f"substr({text}, instr({text}, {needle}) + length({needle}))"


def shift_vowels(text: str) -> str:
    return f"translate({text}, 'aeiou', 'eioua')"


def prompt(cell: str) -> str:
    """Return SQL that reproduces the built-in instruction prompt verbatim."""
    return (
        "('Below is an instruction that describes a task, paired with an input that provides "
        "further context. Write a response that appropriately completes the request.' || chr(10) "
        "|| '### Instruction:' || chr(10) "
        "|| 'Translate the following sentences from English to Vietnamese.' || chr(10) "
        f"|| '### Input:' || chr(10) || {TRIPLE_QUOTES} || {cell} || {TRIPLE_QUOTES} || chr(10) "
        "|| '### Response:')"
    )


def prompt_tokens(cell: str) -> str:
    return f"(38 + len({words(f'{TRIPLE_QUOTES} || {cell} || {TRIPLE_QUOTES}')}))"


def translated(
    cell: str, language: str = "'Vietnamese'", limit: int | None = None
) -> str:
    """Return SQL for the translation that `StandInModel` produces for a cell."""
    too_long_clause = (
        f"WHEN {prompt_tokens(cell)} >= {limit} THEN NULL" if limit else ""
    )
    completion = f"'[' || {language} || '] ' || {shift_vowels(cell)}"
    return f"CASE WHEN {is_blank(cell)} THEN '' {too_long_clause} ELSE {clean(completion)} END"


def translated_text_columns(limit: int | None = None) -> str:
    return ", ".join(
        f"{translated(name, limit=limit)} AS {name}_Vietnamese"
        for name in ("problem", "solution")
    )


def chunk_name(chunk_no: str) -> str:
    return f"printf('chunk_%05d', {chunk_no})"
