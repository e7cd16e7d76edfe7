"""The hosts and URL list entries in these tests are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from meterline.llm.url_lists import (
    drop_blocked,
    build_validity_intervals,
    with_blocklist_status,
)
from tests.llm.corpus import make_df_with_conflicting_columns
from tests.support import NOON, assert_same_rows, collect_column, make_df

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
ACTIONS = ["remove", "allow", "block"]


def find_effective_entry(url, fetched_at, entries):
    """Replay list changes up to `fetched_at` and select the most specific entry matching the URL."""
    host, _, path = url.removeprefix("https://").partition("/")
    latest_actions = {}
    for list_name, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if fetched_at is None or effective_at <= fetched_at:
            latest_actions[list_name, pattern] = action
    matches = []
    for (list_name, pattern), action in latest_actions.items():
        domain, *segments = pattern.split("/")
        path_matches = path.split("/")[: len(segments)] == segments
        url_matches = path_matches and f".{host}".endswith(f".{domain}")
        if url_matches and action != "remove":
            matches.append(
                (-len(segments), -len(domain), action != "block", list_name, pattern)
            )
    *_, allowed, list_name, pattern = min(matches, default=(True, None, None))
    return not allowed, list_name, pattern


@pytest.mark.usefixtures("any_limits")
def test_blocklist_status_matches_changelog_replay(spark):
    rng = random.Random(1)
    offset_seconds = [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 10) for _ in range(40)
    ]
    effective_times = [NOON + timedelta(seconds=offset) for offset in offset_seconds]
    hosts = [
        "example.org",
        "a.example.org",
        "b.a.example.org",
        "notexample.org",
        "example.com",
    ]
    urls = [host + path for host in hosts for path in ("", "/x", "/x/y", "/xy")]
    column_values = (
        ["spam", "adult"],
        [*urls, *urls[:1] * 20],
        ACTIONS,
        effective_times,
    )
    entries = [tuple(map(rng.choice, column_values)) for _ in range(250)]
    fetch_times = [
        None,
        *effective_times,
        *[time - timedelta(microseconds=1) for time in effective_times],
    ]
    captures = [
        (f"https://{rng.choice(urls)}", rng.choice(fetch_times)) for _ in range(600)
    ]

    status_df = with_blocklist_status(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    expected = [
        (*capture, *find_effective_entry(*capture, entries)) for capture in captures
    ]
    assert_same_rows(status_df.drop("valid_from", "valid_to"), expected)


def test_builds_half_open_validity_intervals(spark):
    days = [datetime(2023, 1, day) for day in range(1, 5)]
    changes = zip(["remove", "block", "remove", "allow"], days)
    entries = [(None, "Example.org/a/", *change) for change in changes] * 2
    invalid_entries = [
        (None, "block", NOON),
        ("a.org", "?", NOON),
        ("a.org", "block", None),
    ]
    entries += [("x", *entry) for entry in invalid_entries]
    entry_key = (None, "example.org", "/a")
    assert_same_rows(
        build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries)),
        [(*entry_key, "block", days[1], days[2]), (*entry_key, "allow", days[3], None)],
    )


def test_matches_only_on_normalized_host_and_path(spark):
    blocked_urls = [
        "HTTP://User:pw@WWW.Bad.example.:8080/?q#f",
        " bad.example ",
        "//[::1]:80//a//b/",
    ]
    allowed_urls = [
        None,
        "",
        "http://",
        "http://bad.example@good.example/bad.example?bad.example",
    ]
    allowed_urls += [
        "http://[::1]/A",
        "http://" + "a." * 5_000 + "example" + "/b" * 5_000,
    ]
    rows = [(url, NOON) for url in blocked_urls + allowed_urls]
    captures_df = make_df_with_conflicting_columns(
        spark, rows, CAPTURES_SCHEMA, "host", "blocked", "pattern"
    )
    entries = [("x", pattern, "block", NOON) for pattern in ("bad.example", "[::1]/a")]
    allowed_df = drop_blocked(captures_df, make_df(spark, ENTRIES_SCHEMA, entries))
    assert allowed_df.columns == captures_df.columns
    assert collect_column(allowed_df, "url") == allowed_urls


def test_handles_empty_captures_or_entries(spark):
    captures_df = make_df(spark, CAPTURES_SCHEMA, [("a.org", NOON)])
    entries_df = make_df(spark, ENTRIES_SCHEMA, [("x", "a.org", "block", NOON)])
    assert collect_column(
        with_blocklist_status(captures_df, entries_df.limit(0)), "blocked"
    ) == [False]
    assert with_blocklist_status(captures_df.limit(0), entries_df).isEmpty()
