"""A small test workspace with null, duplicate and boundary values and dangling foreign keys.

All names, texts and chat turns are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparklingo.sources.tables import SCHEMAS
from tests.plain import EDGE_CASE_TEXTS

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
DATASETS = ["hot/sums", "Hot/sums", "", "a=b/%2F *?", "\U0001f600", "\uffff"]
SPLITS = [("default", "train")] * 8 + [
    ("default", "Train"),
    ("default", ""),
    ("x/..", "train"),
]
LONG_TEXTS = [
    "w " * 7961,
    "w " * 7960 + "w",
    "w\u2003" * 12762,
    "long " * 400,
    "a b " * 60,
]
TEMPLATES = [None, "no place", "{text}", "{{text}} {src}>{trg} {text} $1 \\ %s {TEXT}"]
TEMPLATES += ["{s{trg}}{text}"]
EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "\x0c",
    "\r",
    "[]",
    "7",
    "null",
    "{}",
    "{} {}",
    "{},",
    "{}]",
    '{"id": 1',
    '{"id": 1,}',
    "{'id': 1}",
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 1e2}',
    '{"id": -0}',
    '{"id": 01}',
    '{"id": true}',
    '{"ID": "x", "Problem": 1}',
    f'{{"id": {LONG_MAX}}}',
    f'{{"id": {LONG_MAX + 1}}}',
    f'{{"id": {-LONG_MAX - 1}, "other": {10**50}, "tiny": 1e-999}}',
    '{"problem": 5}',
    '{"problem": ["a"]}',
    '{"solution": {"a": "b"}}',
    '{"problem": "raw\ttab"}',
    '{"problem": "\\x41"}',
    '{"problem": "\\u004\u0131"}',
    '{"problem": "\\\\underline"}',
    '{"other": NaN}',
    '{"b": [1, {"c": null}], "a": 1.5, "A": true, "": null}',
    '{"id": 1} // note',
    '\r {"\\u0069d":\r2} \t',
    '\ufeff{"id": 3}',
]


def write(folder: Path, seed: int = 0) -> None:
    """Write every workspace table to `folder` as a Parquet file."""
    builder = _WorkspaceBuilder(seed)
    rows = builder.dataset_rows()
    runs = builder.translation_runs()
    folders, chunk_rows = builder.checkpoints(rows)
    tables = {
        "dataset_rows": rows,
        "dataset_files": builder.dataset_files(),
        "documents": builder.documents(),
        "conversations": builder.conversations(),
        "prompt_templates": [
            (index, "t", body) for index, body in enumerate(TEMPLATES)
        ],
        "translation_runs": runs,
        "chunk_events": builder.chunk_events(),
        "chunk_folders": folders,
        "chunk_rows": chunk_rows,
        "model_outputs": builder.model_outputs(rows),
        "eval_segments": builder.eval_segments(),
        "eval_candidates": builder.eval_candidates(),
        "row_edits": builder.row_edits(rows),
    }
    for name, records in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        shuffled = [
            dict(zip(schema.names, row))
            for row in builder.sample(records, len(records))
        ]
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), folder / f"{name}.parquet"
        )


def _chunk_train_split(rows: list[tuple], dataset: str) -> list[list[tuple]]:
    """Return a dataset's train split as chunks of 20 (row_id, problem, solution) tuples."""
    train = sorted(
        (row[0], *row[4:6]) for row in rows if row[1:4] == (dataset, *SPLITS[0])
    )
    return [train[start : start + 20] for start in range(0, len(train), 20)]


class _WorkspaceBuilder(Random):
    """Generate each table as tuples in schema order. Run i is a valid run on dataset i."""

    def pick(self, *values):
        return self.choice(values)

    def text(self, edge_case_rate: float = 0.4) -> str | None:
        if self.random() < edge_case_rate:
            return self.choice(EDGE_CASE_TEXTS)
        return " ".join(
            self.choices(["ka", "lo", "mi", "Mi", "4", "40."], k=self.randint(1, 12))
        )

    def time(self) -> datetime:
        start = datetime(*self.pick(*[(2026, 3, 29)] * 5, (1969, 12, 31)), tzinfo=UTC)
        return start + timedelta(
            minutes=30 * self.randrange(5), microseconds=self.pick(0, 0, -1)
        )

    def flag(self) -> bool | None:
        return self.pick(None, False, True)

    def twice_over(self, records: list[tuple]) -> list[tuple]:
        return records + self.sample(records, len(records) // 4)

    def dataset_rows(self) -> list[tuple]:
        ids = [-LONG_MAX - 1, LONG_MAX, *self.sample(range(-900, 900), 300)]
        solutions = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
        solutions += [self.text(0.1) for _ in ids[len(solutions) :]]
        turns = [
            None,
            {},
            {"role": "user"},
            *({"role": "r", "content": t} for t in EDGE_CASE_TEXTS),
        ]
        return [
            (
                row_id,
                self.pick(*DATASETS, *DATASETS[:1] * 4),
                *self.choice(SPLITS),
                self.pick("the stock text", self.text(0.2), self.text(0.2)),
                solution,
                self.pick(None, "English", "German", ""),
                self.flag(),
                self.pick(None, -99999999),
                self.pick(None, self.time()),
                self.pick(None, b"", b"\xff\x00"),
                self.pick(None, self.choices(turns, k=self.randrange(4))),
                self.pick(None, [], [("k", None), ("", "v")]),
            )
            for row_id, solution in zip(ids, solutions)
        ]

    def translation_runs(self) -> list[tuple]:
        text_cols = ["problem", "solution"]
        col_lists = [
            None,
            [],
            [None],
            text_cols,
            text_cols,
            ["problem"],
            ["solution", "solution", None],
        ]
        col_lists += [
            ["PROBLEM", "problem"],
            ["score", "nope"],
            ["\u017folution"],
            text_cols[::-1],
        ]
        valid_runs = [
            (
                index,
                self.time(),
                dataset,
                None,
                text_cols,
                "English",
                "Vietnamese",
                "m",
                "out",
            )
            for index, dataset in enumerate(DATASETS)
        ]
        return valid_runs + [
            (
                run_id,
                self.time(),
                self.pick(*DATASETS, *DATASETS[:1] * 4, "unknown"),
                self.pick(None, None, "train", "Train", "", "test"),
                self.choice(col_lists),
                self.pick("English", "English", "{trg}", "\xa0"),
                self.pick(
                    "Vietnamese", "Vietnamese", "vietnamese", "", '{text} $1 """', "e"
                ),
                self.pick("m", "M"),
                "out",
                self.pick(None, None, *range(len(TEMPLATES) + 1)),
                self.pick(None, 8000, 0, INT_MAX),
                self.pick(None, 0, 1, 2, -1, 2**62, LONG_MAX, -LONG_MAX - 1),
                self.pick(None, None, 20, 1, 3, 0, -INT_MAX - 1, INT_MAX),
                self.pick(None, 8, 0),
                *(self.flag() for _ in range(3)),
            )
            for run_id in range(len(valid_runs), 70)
        ]

    def checkpoints(self, rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        extra_names = [
            "chunk_00000_old",
            "bak_chunk_1",
            "Chunk_00000",
            "chunk_000001",
            "chunk_",
            "logs",
        ]
        extra_names += [
            "chunk_99999",
            "chunk_100000",
            f"chunk_{LONG_MAX}",
            f"chunk_{LONG_MAX + 1}",
        ]
        folders, chunk_rows = [], []
        for run_id, dataset in enumerate(DATASETS):
            chunks = _chunk_train_split(rows, dataset)
            chunks_by_name = {
                f"chunk_{chunk_no:05d}": chunk for chunk_no, chunk in enumerate(chunks)
            }
            for name, records in (
                chunks_by_name | dict.fromkeys(self.sample(extra_names, 6), chunks[0])
            ).items():
                fault = (
                    self.randrange(20)
                    if run_id % 2 == 0 or name in extra_names
                    else None
                )
                if fault == 0:
                    continue
                edited_row = (records[0][0], "since edited", records[0][2])
                invalid_chunks = [
                    records[1:],
                    records + records[:1],
                    records[1:] + records[-1:],
                    [edited_row, *records[1:]],
                    [],
                ]
                writer_run_id = {1: None, 2: 999, 3: self.randrange(70)}.get(
                    fault, run_id
                )
                folders.append(
                    (
                        len(folders),
                        dataset,
                        name,
                        fault != 4,
                        writer_run_id,
                        self.time(),
                    )
                )
                for row_no, row in enumerate(
                    dict(enumerate(invalid_chunks, start=5)).get(fault, records)
                ):
                    translations = (self.old_translation(cell) for cell in row[1:])
                    chunk_rows.append((folders[-1][0], 2 * row_no, *row, *translations))
        return folders, [*chunk_rows, (999, INT_MAX, 5000, "1", "2", "3", None)]

    def old_translation(self, cell: str | None) -> str | None:
        with_marker = f"### Response:\xa0{self.text() or ''}"
        return self.pick(
            cell,
            self.text(),
            with_marker,
            with_marker,
            f"rest of prompt\n{with_marker}",
        )

    def chunk_events(self) -> list[tuple]:
        return self.twice_over(
            [
                (
                    event_id,
                    self.randrange(72),
                    self.pick(0, 0, 1, 2, 3, 7, -1, 99999, LONG_MAX),
                    self.pick(
                        "saved",
                        "skipped",
                        "skipped",
                        "failed",
                        "failed",
                        "failed",
                        "Saved",
                    ),
                    self.pick(None, "out of memory", "timeout"),
                    self.time(),
                )
                for event_id in range(600)
            ]
        )

    def model_outputs(self, rows: list[tuple]) -> list[tuple]:
        cell_keys = [
            (run_id, chunk_no, row[0], column_name)
            for run_id, dataset in enumerate(DATASETS)
            for chunk_no, chunk in list(enumerate(_chunk_train_split(rows, dataset)))[
                -1:
            ]
            for row in chunk
            for column_name in ("problem", "solution")
        ]
        calls = [(*key, "a", "Say a:", "Say a: b", None, 5) for key in cell_keys[:-1]]
        for run_id, chunk_no, row_id, column_name in self.choices(cell_keys, k=400):
            text = self.text()
            prompt = self.pick(None, "", *[f'Say """{text}""":'] * 4)
            response = f'\u3000"""{self.text()}""" '
            calls.append(
                (
                    self.pick(run_id, self.randrange(72)),
                    self.pick(chunk_no, chunk_no, chunk_no, 0, -1, LONG_MAX),
                    self.pick(row_id, row_id, row_id, 5000),
                    self.pick(column_name, column_name, column_name, "Problem"),
                    text,
                    prompt,
                    self.pick(
                        None,
                        response,
                        f"{prompt}{response}",
                        f"\xe9{prompt}{prompt}{response}",
                        prompt,
                    ),
                    self.pick(None, None, None, "", "out of memory"),
                    self.pick(
                        None, 0, -5, INT_MAX, self.randrange(50), self.randrange(50)
                    ),
                )
            )
        return self.twice_over(
            [(index, *call, self.time()) for index, call in enumerate(calls)]
        )

    def row_edits(self, rows: list[tuple]) -> list[tuple]:
        """Generate cell updates (swapped, new or copied), moves, deletes and leading inserts."""
        edits = [(-777_000 - i, *self.choice(rows)[1:], i == 0) for i in range(6)]
        for row in self.sample(rows, 40):
            split_key = self.pick(row[1:4], row[1:4], self.choice(rows)[1:4])
            cells = self.pick(
                row[4:6], row[5:3:-1], (self.text(), None), self.choice(rows)[4:6]
            )
            edits.append((row[0], *split_key, *cells, *row[6:], self.random() < 0.2))
        return edits

    def eval_segments(self) -> list[tuple]:
        return [
            (index, "en", self.pick("vi", ""), self.text(), self.text())
            for index in range(40)
        ]

    def eval_candidates(self) -> list[tuple]:
        return [
            (
                candidate_id,
                self.pick(1, self.randrange(42), self.randrange(42)),
                self.pick("m", "M"),
                self.pick("none", "none", "4bit", "None"),
                self.text(),
                self.pick(None, -1, 101, self.randrange(101), self.randrange(101)),
            )
            for candidate_id in range(400)
        ]

    def documents(self) -> list[tuple]:
        boundary_texts = [" " + "w\n" * count for count in (499, 500, 501, 1000)] + [
            '""" ' * 501
        ]
        texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, *boundary_texts]
        return [(7 * i - 90, text, None, "s", i) for i, text in enumerate(texts)]

    def conversations(self) -> list[tuple]:
        turns = [
            (
                self.randrange(-1, 3),
                self.pick(None, 0, 1),
                self.pick(None, "a", "B"),
                self.text(),
            )
            for _ in range(80)
        ]
        return turns + [(1, 0, "a", "the same turn")] * 90

    def dataset_files(self) -> list[tuple]:
        newline_edge_cases = ['id\n\n""\r\n\r\n1\n \n', "x,problem\n,a\rb"]
        contents = {
            ".jsonl": [self.jsonl() for _ in range(8)]
            + ["\n".join(EDGE_CASE_JSON_LINES)],
            ".csv": [self.csv() for _ in range(12)] + newline_edge_cases,
            ".txt": [*EDGE_CASE_TEXTS, "a\n\nb\r\r\n", "a\x0bb\x85c\u2028"],
            ".JSONL": ["{}"],
        }
        files = []
        for extension, texts in contents.items():
            for content in [*texts, None, "", "\ufeff", "\n", f"\ufeff{texts[-1]}"]:
                name = f"{self.choice(DATASETS)}{len(files)}{extension}"
                location = (self.choice(DATASETS[:2]), *self.choice(SPLITS), name)
                files.append((len(files), *location, content, self.time()))
        return files

    def jsonl(self) -> str:
        records = [
            {"id": n, "solution": self.text(), "problem": self.text()} for n in range(8)
        ]
        lines = [
            json.dumps(record, ensure_ascii=self.pick(False, True))
            for record in records
        ]
        return self.pick("\n", "\r\n").join(
            self.sample(lines + EDGE_CASE_JSON_LINES, 25)
        )

    def csv(self) -> str:
        header = self.sample(
            ["id", "problem", "solution", "Problem", " id"], self.randint(2, 5)
        )
        ids = [
            "",
            "1",
            "-007",
            "+1",
            " 1",
            "1.0",
            "-",
            "1\n",
            "\u0663",
            LONG_MAX,
            LONG_MAX + 1,
        ]
        content = io.StringIO()
        writer = csv.writer(
            content, quoting=self.pick(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
        )
        writer.writerow(header)
        for _ in range(12):
            record = [
                self.choice(ids) if name == "id" else self.text(0.8) for name in header
            ]
            writer.writerow(self.pick(*[record] * 5, record[1:], [*record, ""], []))
        return content.getvalue().removesuffix(self.pick("", "\r\n"))
