"""Test the URL filter's as-of join against a per-capture rule replay. All sites are fictional."""

from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from sparklingo.llm import urls
from sparklingo.llm.url_filter import apply_url_rules
from tests.frames import make_df, get_query_plan, collect_rows, make_text_df, values
from tests.llm.corpus import has_conflicting_columns, with_conflicting_columns

CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
EXPIRING_ENTRIES_SCHEMA = f"{ENTRIES_SCHEMA}, expires_at timestamp"


def day_to_timestamp(day: int | None) -> datetime | None:
    return None if day is None else datetime(2026, 1, 1, tzinfo=UTC) + timedelta(day)


def reference_url_decision(
    url: str, fetched_at: datetime, entries: list[tuple]
) -> tuple:
    """Return the action, list name and pattern of the winning rule for a plain `host/path` URL."""
    latest = {}
    for list_name, pattern, action, start, end in entries:
        if start <= fetched_at:
            entry = (
                start,
                ["remove", "allow", "block"].index(action),
                end or day_to_timestamp(10**6),
                action,
            )
            latest[list_name, pattern] = max(
                entry, latest.get((list_name, pattern), entry)
            )
    host, *path = url.split("/")
    candidates = []
    for (list_name, pattern), (_, _, end, action) in latest.items():
        domain, *prefix = pattern.split("/")
        is_match = f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
        if is_match and action != "remove" and fetched_at < end:
            candidates.append(
                (-domain.count("."), -len(prefix), action, list_name, pattern)
            )
    return min(candidates)[2:] if candidates else (None, None, None)


def test_applies_rules_in_effect_at_fetch_time(spark):
    rng = Random(0)

    def generate_url() -> str:
        host = rng.choice(
            ["hot.test", "hot.test", "a.hot.test", "b.a.hot.test", "nothot.test"]
        )
        return "/".join([host, *rng.choices(["x", "xy"], k=rng.randint(0, 3))])

    entries = []
    for _ in range(400):
        start = rng.randrange(300)
        action = rng.choice(["block", "allow", "remove", "remove"])
        end = rng.choice([None, start + rng.randint(-1, 20)])
        entries.append(
            (
                rng.choice("pq"),
                generate_url(),
                action,
                day_to_timestamp(start),
                day_to_timestamp(end),
            )
        )
    captures = [
        (i, generate_url(), day_to_timestamp(rng.randint(-10, 330)))
        for i in range(1500)
    ]

    result_df = apply_url_rules(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, EXPIRING_ENTRIES_SCHEMA, entries),
    )
    actual = values(result_df, F.struct("action", "list_name", "pattern"))
    assert actual == [
        reference_url_decision(url, fetched_at, entries)
        for _, url, fetched_at in captures
    ]
    assert {decision.action for decision in actual} == {"block", "allow", None}
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_handles_edge_case_captures_and_entries(spark):
    entries = [
        (None, "HTTP://Bad.Test./", "block", None),
        ("l", "bad.test/fine", "allow", day_to_timestamp(5)),
        ("l", "0.0.1", "block", day_to_timestamp(0)),
        ("l", "gone.test", "block", day_to_timestamp(0)),
        ("l", "gone.test", "remove", day_to_timestamp(9)),
        *[
            ("l", None, "block", day_to_timestamp(0)),
            ("l", "/", "block", day_to_timestamp(0)),
            ("l", "test", None, day_to_timestamp(0)),
        ],
    ]
    cases = [
        (" https://user:pw@WWW.BAD.test:8080/a?b#c", -20_000, True),
        ("http://bad.test//%46ine/page", 5, False),
        ("http://bad.test/fine", 4, True),
        ("http://bad.test/finest%", 5, True),
        ("http://" + "a." * 5000 + "bad.test" + "/b" * 5000, 5, True),
        ("http://good.test/bad.test?bad.test", 5, False),
        ("http://10.0.0.1/", 5, False),
        *[("http://gone.test", 8, True)] * 2,
        *[("http://gone.test", None, False), ("http://bad.test", None, True)],
        *[(None, 5, False), ("", None, False), ("://", 5, False)],
    ]
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(i, url, day_to_timestamp(day)) for i, (url, day, _) in enumerate(cases)],
    )
    captures_df = with_conflicting_columns(captures_df).withColumn("pattern", F.lit(1))
    actual = collect_rows(
        apply_url_rules(
            captures_df, make_df(spark, ENTRIES_SCHEMA, entries * 2)
        ).orderBy("id")
    )
    assert [row["blocked"] for row in actual] == [blocked for _, _, blocked in cases]
    assert has_conflicting_columns(actual) and actual[0]["pattern"] == "bad.test"


def test_handles_empty_input(spark):
    captures_df = make_df(spark, CAPTURES_SCHEMA, [(1, "a.test", day_to_timestamp(0))])
    entries_df = make_df(spark, ENTRIES_SCHEMA, [])
    assert values(apply_url_rules(captures_df, entries_df), "blocked") == [False]
    assert apply_url_rules(captures_df.limit(0), entries_df).collect() == []


def test_surt_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://me@WWW.Example.test:443/A?z=1&a=2#top": "test,example)/a?a=2&z=1",
        "blog.example.test:8080": "test,example,blog:8080)/",
        "http://10.0.0.1/a b\nc": "10.0.0.1)/a%20b%20c",
        "http://[::1]/": "[::1])/",
        None: ")/",
    }
    assert values(
        make_text_df(spark, expected_keys), urls.surt_key(F.col("text"))
    ) == list(expected_keys.values())
