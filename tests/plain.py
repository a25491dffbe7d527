"""Pure-Python reference implementations of the Spark logic, and edge-case input texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

# Synthetic strings chosen to cover as many edge cases as possible.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\u3000\x1c\n\x85",
    "\u200b",
    "\ufeffmark first",
    "task",
    "English",
    "a",
    "\\N",
    "null",
    '"',
    '""',
    '"""',
    '""""a""',
    'def f(): """doc"""',
    '\xa0 edge "spaces" \u2028',
    "one\rtwo\r\nthree\n",
    "\r",
    "#tab\tcomma, back\\slash\\",
    "nul\x00inside",
    "50% of {text} {src} $1 \\1 %s",
    'a"""\n### Response: b',
    "### Response: 12 apples, 07 pears, 3.5 and 12",
    "Vietnamese.\n### Input:\n",
    "\U0001f600 e\u0301 \xe9 \uffff \u0663 \u65e5\u672c\u8a9e",
    "AEIOU aeiou 7 12 3,5",
]


def prompt(cell: str, src: str = "English", trg: str = "Vietnamese") -> str:
    """Return the exact text of the built-in instruction prompt for a cell."""
    return (
        "Below is an instruction that describes a task, paired with an input that provides "
        "further context. Write a response that appropriately completes the request.\n"
        f"### Instruction:\nTranslate the following sentences from {src} to {trg}.\n"
        f'### Input:\n"""{cell}"""\n### Response:'
    )


def has_content(cell: str | None) -> bool:
    return bool(cell and cell.strip())


def clean(text: str) -> str:
    return text.replace('"""', "").strip()


def translation(cell: str | None, trg: str = "Vietnamese") -> str | None:
    """Return the expected translation of a cell by `StandInModel`."""
    if not has_content(cell):
        return None if cell is None else ""
    return clean(f"[{trg}] {cell.translate(str.maketrans('aeiou', 'eioua'))}")


def count_shared_ngrams(left: Sequence, right: Sequence, n: int) -> int:
    def count_ngrams(items: Sequence) -> Counter:
        return Counter(tuple(items[i : i + n]) for i in range(len(items) - n + 1))

    return (count_ngrams(left) & count_ngrams(right)).total()


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
