"""Tests for uploaded files, using Python's JSON and CSV parsers as the reference."""

import csv
import io
import json
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparklingo import read_published
from sparklingo.queries import files, jobs
from sparklingo.sources import uploads
from sparklingo.sources.json_objects import parse_members
from sparklingo.sources.tables import SCHEMAS
from sparklingo.sources.upload_snapshot import UploadSnapshot
from tests import plain
from tests.frames import make_df, read_stored_rows

INT64_RANGE = range(-(2**63), 2**63)


def json_records(content):
    """Return (line_no, fields) for each non-blank line.

    `fields` is (id, problem, solution), or None if the line is invalid.
    """
    lines = enumerate(re.split("\r?\n", content), start=1)
    return [
        (line_no, parse_json_fields(line))
        for line_no, line in lines
        if line.strip(" \t")
    ]


def parse_json_fields(line):
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    key, *texts = fields = tuple(map(record.get, uploads.UPLOAD_FIELDS))
    is_valid_key = key is None or (type(key) is int and key in INT64_RANGE)
    return (
        fields
        if is_valid_key and all(isinstance(text, str | None) for text in texts)
        else None
    )


def parse_csv_rows(content):
    # Python's csv module also treats a lone CR as a record terminator, so mask it before parsing.
    masked = io.StringIO(re.sub("\r(?!\n)", "\ue000", content), newline="")
    return [
        [cell.replace("\ue000", "\r") for cell in row]
        for row in csv.reader(masked)
        if row
    ]


def csv_records(content):
    rows = parse_csv_rows(content)
    return [
        (record_no, parse_csv_fields(rows[0], row))
        for record_no, row in enumerate(rows[1:], start=1)
    ]


def parse_csv_fields(header, row):
    key, *texts = (
        dict(zip(header, row)).get(name) or None for name in uploads.UPLOAD_FIELDS
    )
    is_valid_key = key is None or (
        re.fullmatch("-?[0-9]+", key) and int(key) in INT64_RANGE
    )
    return (
        (key and int(key), *texts) if is_valid_key and len(row) == len(header) else None
    )


def iter_uploaded_files(data_dir, suffix):
    for file in sorted(
        read_stored_rows(data_dir, "dataset_files"), key=lambda file: file["file_name"]
    ):
        if file["file_name"].endswith(suffix):
            yield file, (file["content"] or "").removeprefix("\ufeff")


def create_single_file_df(spark, content):
    return make_df(
        spark, SCHEMAS["dataset_files"], [(1, "d", "default", "train", "f", content)]
    )


@pytest.mark.parametrize(
    ("query", "ending", "parse"),
    [
        (files.read_split_jsonl, ".jsonl", json_records),
        (files.read_split_csv, ".csv", csv_records),
    ],
)
def test_records_are_validated_parsed_and_numbered(
    spark, data_dir, query, ending, parse
):
    expected, positions = [], Counter()
    for file, content in iter_uploaded_files(data_dir, ending):
        if (file["config"], file["split"]) == ("default", "train"):
            for record_no, fields in parse(content):
                parsed_values = (
                    (positions[file["dataset"]], *fields) if fields else (None,) * 4
                )
                expected.append(
                    (
                        file["file_id"],
                        record_no,
                        file["dataset"],
                        bool(fields),
                        *parsed_values,
                    )
                )
                positions[file["dataset"]] += bool(fields)
    assert expected
    assert sorted(query(spark, data_dir).collect()) == sorted(expected)


def test_translates_valid_lines_in_all_splits(spark, data_dir):
    assert sorted(jobs.translate_uploaded_files(spark, data_dir).collect()) == sorted(
        (file["file_id"], line_no, fields[0], *map(plain.translation, fields[1:]))
        for file, content in iter_uploaded_files(data_dir, ".jsonl")
        for line_no, fields in json_records(content)
        if fields
    )


def test_translating_uploads_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = jobs.translate_uploaded_files(
        spark, odd_dir, str(tmp_path)
    ).collect()
    second_run_rows = jobs.translate_uploaded_files(
        spark, odd_dir, str(tmp_path)
    ).collect()
    assert sorted(second_run_rows) == sorted(first_run_rows)
    n_lines = sum(
        len(json_records(content))
        for _, content in iter_uploaded_files(odd_dir, ".jsonl")
    )
    assert read_published(spark, str(tmp_path / "quarantine")).count() == n_lines - len(
        first_run_rows
    )


def test_translated_lines_are_written_in_source_order(spark, odd_dir, tmp_path):
    n_lines = jobs.translate_uploaded_files(spark, odd_dir, str(tmp_path)).count()
    for partition_dir in tmp_path.glob("published/data/shard_group=*"):
        content = b"".join(
            shard.read_bytes() for shard in sorted(partition_dir.glob("*.json"))
        )
        records = [json.loads(line) for line in content.splitlines()]
        sort_keys = [
            (record["dataset"], record["file_name"], record["line_no"])
            for record in records
        ]
        assert sort_keys == sorted(sort_keys)
        n_lines -= len(records)
    assert n_lines == 0


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a,"\r\n\\ 1', max_size=6), max_size=4), min_size=30))
def test_parse_csv_matches_stdlib_on_correctly_quoted_input(spark, rows):
    content = io.StringIO()
    csv.writer(content).writerows([["solution", "problem"], *rows])
    actual = uploads.parse_csv(
        create_single_file_df(spark, content.getvalue()), uploads.UPLOAD_FIELDS
    ).collect()
    assert {
        row.record_no: (row.id, row.problem, row.solution) if row.valid else None
        for row in actual
    } == dict(csv_records(content.getvalue()))


def test_long_fields_and_records_are_not_truncated(spark):
    long_text = 'a "quoted",\nline ' * 100_000
    content = io.StringIO()
    csv.writer(content).writerows([["problem"], [long_text], ["x"] * 100_000])
    parsed_df = uploads.parse_csv(
        create_single_file_df(spark, content.getvalue()), {"problem": "string"}
    )
    assert sorted(parsed_df.select("valid", "problem").collect()) == [
        (False, None),
        (True, long_text),
    ]
    jsonl_file_df = create_single_file_df(spark, json.dumps({"problem": long_text}))
    assert (
        uploads.parse_jsonl(jsonl_file_df, {"problem": "string"}).first().problem
        == long_text
    )


def test_invalid_lines_are_quarantined_with_file_line_number_and_raw_text(
    spark, tmp_path
):
    # The third line is a synthetic truncated record.
    parsed_df = uploads.parse_jsonl(
        create_single_file_df(spark, '{}\n\n{"id": \r\n'), uploads.UPLOAD_FIELDS
    )
    assert uploads.quarantine(parsed_df, "line_no", str(tmp_path)).collect() == [
        (1, "d", "default", "train", "f", 3, '{"id": ')
    ]


def test_rejects_unsupported_field_types(spark):
    with pytest.raises(ValueError, match="double"):
        uploads.parse_csv(create_single_file_df(spark, ""), {"score": "double"})


def test_validates_lines_exceeding_spark_parser_limits(spark):
    long_text = "x" * 20_000_001
    nested_array = "[" * 100_000 + "]" * 100_000
    valid_lines = [
        f'{{"id": 1, "problem": "{long_text}"}}',
        f'{{"n": {"9" * 5000}, "id": 2}}',
    ]
    valid_lines += [f'{{"deep": {nested_array}, "id": 3, "problem": "\\u00e9"}}']
    invalid_lines = [
        f'{{"id": {"9" * 1001}}}',
        f'{{"deep": {nested_array[:-1]}}}',
        f'{{"problem": {nested_array}}}',
    ]
    parsed_df = uploads.parse_jsonl(
        create_single_file_df(spark, "\n".join(valid_lines + invalid_lines)),
        uploads.UPLOAD_FIELDS,
    )
    actual = sorted(
        parsed_df.selectExpr("line_no", "valid", "id", "length(problem)").collect()
    )
    assert actual[:3] == [
        (1, True, 1, len(long_text)),
        (2, True, 2, None),
        (3, True, 3, 1),
    ]
    assert [row.valid for row in actual[3:]] == [False] * 3


JSON_FRAGMENTS = [
    *"{}[]:, 0-",
    '"a"',
    '"b":',
    '{"c":',
    "1",
    "1.5",
    "null",
    "true",
    '"\\n"',
    "\\",
    "[]",
]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join))
def test_fallback_json_parser_matches_stdlib(fragment):
    for line in (fragment, f'{{"k":{fragment}}}', f'{{"k":[{fragment}]}}'):
        members = parse_members(line)
        assert (members is None) == (parse_json_fields(line) is None)
        if members is not None:
            assert {name: data_type for name, data_type, _ in members} == kinds_in(
                json.loads(line)
            )


def kinds_in(record):
    type_names = {
        bool: "boolean",
        int: "double",
        float: "double",
        str: "string",
        type(None): None,
    }
    bigint_fields = {
        name: "bigint"
        for name, value in record.items()
        if type(value) is int and value in INT64_RANGE
    }
    return {
        name: type_names.get(type(value), "nested") for name, value in record.items()
    } | bigint_fields


def as_literal(field):
    is_literal = re.fullmatch(
        r"true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", field
    )
    return json.loads(field) if is_literal else field or None


def test_infers_schema_per_split_with_columns_in_first_seen_order(spark, data_dir):
    schemas_by_split = defaultdict(list)
    for file, content in iter_uploaded_files(data_dir, (".jsonl", ".csv")):
        if file["file_name"].endswith(".csv"):
            header, *rows = parse_csv_rows(content) or [[]]
            records = [
                dict(zip(header, map(as_literal, row)))
                for row in rows
                if len(row) == len(header)
            ]
        else:
            lines = re.split("\r?\n", content)
            records = [
                json.loads(line) for line in lines if parse_members(line) is not None
            ]
        schemas_by_split[file["dataset"], file["config"], file["split"]] += map(
            kinds_in, records
        )

    expected = []
    for split_key, record_schemas in schemas_by_split.items():
        for column_no, name in enumerate(
            dict.fromkeys(name for schema in record_schemas for name in schema)
        ):
            types = [schema[name] for schema in record_schemas if schema.get(name)]
            is_mixed_numeric = set(types) == {"bigint", "double"}
            data_type = (
                types[0]
                if len(set(types)) == 1
                else "double" if is_mixed_numeric else "string"
            )
            expected.append(
                (
                    *split_key,
                    name,
                    column_no,
                    data_type,
                    len(record_schemas),
                    len(types),
                )
            )
    assert sorted(files.snapshot_uploaded_splits(spark, data_dir).collect()) == sorted(
        expected
    )


def test_snapshot_reads_single_split_with_inferred_schema(spark, tmp_path):
    uploaded_files = [
        ("train", "b.jsonl", '{"tags": ["x"], "n": 2.5}\nnot JSON'),
        ("train", "a.csv", "z,n,ok\n007,1,true\nragged\n"),
        ("test", "a.csv", "other\n1"),
    ]
    rows = [
        (file_id, "d", "default", *file) for file_id, file in enumerate(uploaded_files)
    ]
    files_df = make_df(spark, SCHEMAS["dataset_files"], rows)
    UploadSnapshot.take(files_df, str(tmp_path))
    train_df = UploadSnapshot.take(files_df.limit(0), str(tmp_path)).read_split("d")
    assert (
        train_df.schema.simpleString()
        == "struct<z:string,n:double,ok:boolean,tags:variant>"
    )
    actual = train_df.selectExpr("z", "n", "ok", "to_json(tags)").collect()
    assert actual == [("007", 1.0, True, None), (None, 2.5, None, '["x"]')]
    quarantined_df = read_published(spark, f"{tmp_path}/quarantine").select(
        "file_name", "raw"
    )
    assert sorted(quarantined_df.collect()) == [
        ("a.csv", "ragged"),
        ("b.jsonl", "not JSON"),
    ]
