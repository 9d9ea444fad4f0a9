"""Strict JSON parsing of catalogs and scoring messages. All documents here are made up for the tests."""

import json
import random
from datetime import date, datetime

import pytest

from featurewatch.functions import large_json
from featurewatch.operators.catalog_entries import (
    EntryLayout,
    entry_keys,
    field_inventory,
    look_up_entry,
    parse_catalogs,
)
from featurewatch.operators.catalog_fields import flatten_catalogs
from featurewatch.operators.catalog_report import analyse_catalogs
from featurewatch.operators.requests import parse_requests
from featurewatch.sources.json_documents import DUPLICATE_KEYS_SETTING
from tests.support import assert_rows, rows

LAYOUT = EntryLayout(("name",), ("info", "stats"), ("hp", "speed"))
DOCUMENTS_SCHEMA = "document_id int, body string"
COMPLEX_BODY = """{"data": 1, "data": {
    "b": {"name": "first"}, "a.b": {"name": 7, "info": {"speed": 2, "hp": 1}, "stats": {"hp": null}},
    "b": {"name": "x", "name": "\\u00e9", "stats": {"hp": "9", "speed": 1e2, "HP": 3}},
    "": null, "B": "{\\"name\\": \\"text\\"}", "c": {"info": {"hp": 0.1}, "stats": [1]}, "d": [{"name": "n"}],
    "e": {"stats": {"hp": 5}, "stats": true, "info": {"speed": false, "hp": {"hp": 1, "hp": 2}}}}}"""
EDGE_CASE_BODIES = [
    *[
        COMPLEX_BODY,
        COMPLEX_BODY[:-1],
        COMPLEX_BODY + "}",
        COMPLEX_BODY + " x",
        f"[{COMPLEX_BODY}]",
        f"\n {COMPLEX_BODY}\t",
        f"{COMPLEX_BODY},{COMPLEX_BODY}",
        COMPLEX_BODY + "]",
    ],
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        '{"data": {}}',
        '{"data": []}',
        '{"data": "{}"}',
        '{"Data": {"a": 1}}',
    ],
    *[
        "{'data': {}}",
        '{"data": {"a": NaN}}',
        '{"data": {"a": 01}}',
        '{"data": {"a": 1,}}',
        '{"data": {"a": "\t"}}',
    ],
]
# Values that exceed the JVM parser's limits.
OVERSIZED_VALUES = [
    f'"{"x" * 21_000_000}"',
    "1" * 1200,
    "[" * 1100 + "]" * 1100,
    f'{{"{"n" * 60_000}": 1}}',
]


def refuse(constant):
    raise ValueError(constant)


def member(parent, name, allowed_types):
    value = parent.get(name) if isinstance(parent, dict) else None
    return value if type(value) in allowed_types else None


def reference_parse_catalog(body):
    try:
        document = json.loads(body or "", parse_constant=refuse)
    except ValueError:
        document = None
    data = member(document, "data", [dict])
    status = (
        "bad_json"
        if not isinstance(document, dict)
        else "no_data" if data is None else "ok" if data else "empty"
    )
    return status, data or {}


def fields(entry):
    return (member(entry, "info", [dict]) or {}) | (
        member(entry, "stats", [dict]) or {}
    )


@pytest.fixture(scope="module")
def bodies():
    """Return the edge-case bodies plus copies of COMPLEX_BODY with one or two characters corrupted.

    Non-empty bodies are repeated with a number too long for the JVM parser, to exercise the fallback parser too.
    """
    rng, corrupted = random.Random(11), []
    for _ in range(1500):
        text = COMPLEX_BODY
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0-.ex'])
                + text[pos + rng.randint(0, 1) :]
            )
        corrupted.append(text)
    oversized = [
        text.replace("{", f'{{"pad": {OVERSIZED_VALUES[1]}, ', 1)
        for text in EDGE_CASE_BODIES + corrupted
        if text
    ]
    return dict(enumerate(EDGE_CASE_BODIES + corrupted + oversized))


def test_entries_match_reference_parser(table, bodies):
    expected = []
    for doc_id, body in bodies.items():
        status, data = reference_parse_catalog(body)
        for key, entry in data.items():
            numbers = [
                member(fields(entry), name, [int, float]) for name in LAYOUT.numbers
            ]
            numbers = [None if value is None else float(value) for value in numbers]
            expected.append(
                (doc_id, status, None, key, member(entry, "name", [str]), *numbers)
            )
        if not data:
            expected.append(
                (
                    doc_id,
                    status,
                    None if status == "empty" else body,
                    None,
                    None,
                    None,
                    None,
                )
            )
    assert_rows(
        parse_catalogs(table(DOCUMENTS_SCHEMA, bodies.items()), LAYOUT), expected
    )


def test_keys_are_ordered_by_first_occurrence(table, bodies):
    expected = [
        (doc_id, key, n)
        for doc_id, body in bodies.items()
        for n, key in enumerate(reference_parse_catalog(body)[1])
    ]
    assert_rows(entry_keys(table(DOCUMENTS_SCHEMA, bodies.items())), expected)


@pytest.mark.parametrize("key", ["b", "B", "a.b", "", "absent"])
def test_lookups_match_key_exactly(table, key):
    catalogs = [reference_parse_catalog(body)[1] for body in EDGE_CASE_BODIES]
    result = look_up_entry(
        table(DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_BODIES)), key, LAYOUT
    ).select("document_id", "found", "name")
    assert_rows(
        result,
        [
            (n, key in data, member(data.get(key), "name", [str]))
            for n, data in enumerate(catalogs)
        ],
    )


def test_inventory_counts_each_field_by_type(table):
    documents = table(
        "catalog int, body string",
        [(1, COMPLEX_BODY), (1, "{"), (1, '{"data": {"z": {"info": {"mp": 0.5}}}}')],
    )
    assert rows(
        field_inventory(documents, LAYOUT.sections, ["catalog"]).drop("catalog")
    ) == [
        ("HP", 8, 1, 0, 0, "bigint"),
        ("hp", 8, 1, 1, 2, "string"),
        ("mp", 8, 1, 0, 0, "double"),
        ("speed", 8, 2, 0, 1, "string"),
    ]


def test_flattened_table_has_typed_column_per_field(table):
    extra_body = '{"data": {"z": {"name": "n", "info": {"name": "m", "entry_key": 1e16, "`.": "t", "": 3.0}}}}'
    flat = flatten_catalogs(
        table(DOCUMENTS_SCHEMA, [(1, COMPLEX_BODY), (2, "{"), (3, extra_body)]),
        LAYOUT.texts,
        LAYOUT.sections,
    )
    assert flat.table.dtypes[2:] == [
        *[("name", "string"), ("_", "bigint"), ("HP", "bigint"), ("`.", "string")],
        *[("entry_key_", "double"), ("hp_", "double"), ("speed", "bigint")],
    ]
    non_null_cells = (
        flat.cells()
        .selectExpr("entry_key", "field", "coalesce(string(number_value), text_value)")
        .dropna()
    )
    assert flat.cells().count() == 8 * 7 and rows(non_null_cells) == [
        *[
            ("a.b", "speed", "2.0"),
            ("b", "HP", "3.0"),
            ("b", "name", "é"),
            ("b", "speed", "100.0"),
            ("c", "hp", "0.1"),
        ],
        *[
            ("z", "", "3.0"),
            ("z", "`.", "t"),
            ("z", "entry_key", "1.0E16"),
            ("z", "name", "m"),
        ],
    ]


def test_oversized_documents_and_requests_are_parsed(table):
    texts = [
        f'{{"more": {value}, "applied_on": "2025-01-05", "features": {{"x": 1}}, "data": {{"z": {value}, "a": 0}}}}'
        for value in OVERSIZED_VALUES
    ]
    documents = table(DOCUMENTS_SCHEMA, enumerate([*texts, texts[2][:-1]]))
    deliveries = documents.selectExpr(
        "document_id AS request_id", "0 AS received_at", "body AS payload"
    )
    assert rows(parse_requests(deliveries, ["x"]).rows, "status", "x") == [
        ("bad_json", None),
        *[("ok", 1.0)] * 4,
    ]
    expected_keys = [
        (doc_id, key, pos) for doc_id in range(4) for pos, key in enumerate("za")
    ]
    assert_rows(entry_keys(documents), expected_keys)
    assert parse_catalogs(documents, LAYOUT).filter("status = 'ok'").count() == len(
        expected_keys
    )


def test_oversized_layout_fields_are_parsed(table):
    body = f'{{"data": {{"{"k" * 60_000}": {{"name": {OVERSIZED_VALUES[0]}, "stats": {{"hp": 0.{OVERSIZED_VALUES[1]}}}}}}}}}'
    entries = parse_catalogs(table(DOCUMENTS_SCHEMA, [(1, body)]), LAYOUT)
    assert_rows(
        entries.selectExpr("length(entry_key)", "length(name)", "hp"),
        [(60_000, 21_000_000, 1 / 9)],
    )


def test_deeply_nested_json_is_parsed_and_validated():
    def make_nested_json(leaf):
        return '{"a": 1, "b": ' + '[{"]": ' * 50_000 + leaf + "}]" * 50_000 + "}"

    assert large_json.parse(make_nested_json("0"))["a"] == 1
    assert [
        large_json.parse(make_nested_json(leaf)) for leaf in ("01", "[", "]", '"')
    ] == [None] * 4


def test_parsing_preserves_session_config(spark, table):
    parse_catalogs(table(DOCUMENTS_SCHEMA, [(1, COMPLEX_BODY)]), LAYOUT)
    assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def test_analyse_catalogs_accepts_directory_path(spark, tmp_path):
    def make_entry(name, damage, growth, mp):
        stats = {
            "attackdamage": damage,
            "attackdamageperlevel": growth,
            "mp": mp,
            "mpperlevel": 50,
        }
        return {
            "name": name,
            "title": "the Bold",
            "info": {"mp": 1, "wings": 2},
            "stats": stats,
        }

    catalog = {
        "data": {
            "a": make_entry("Alder", 70, 1, 9500),
            "c": make_entry("Cedar", 47, 3, 0),
        }
    }
    (tmp_path / "good.json").write_text(json.dumps(catalog, indent=2))
    (tmp_path / "cut.json").write_text(json.dumps(catalog)[:-5])
    report = analyse_catalogs(spark, str(tmp_path))
    assert rows(report.entries, "full_name", "wings", "mp") == [
        ("Alder, the Bold", 2, 9500),
        ("Cedar, the Bold", 2, 0),
    ]
    assert rows(report.rankings(k=1), "level", "entry_key") == [
        (0, "a"),
        (10, "a"),
        (18, "c"),
    ]
    assert rows(report.summary().drop("document_id")) == [(2, 78.5, None, 10_000, None)]
    assert rows(report.matching(), "entry_key") == [("a",)]


def test_request_status_reflects_first_failed_check(table):
    status_by_payload = {
        '{"features": {"x": 1}, "applied_on": "2024-02-29", "more": [1]}': "ok",
        None: "bad_json",
        '[{"applied_on": "2025-01-01", "features": {}}]': "bad_json",
        '{"applied_on": "2025-01-01", "features": {}} {}': "bad_json",
        '{"applied_on": "2025-02-29"}': "bad_date",
        '{"applied_on": "2025-1-05", "features": {}}': "bad_date",
        '{"applied_on": "2025-01-05\\n", "features": {}}': "bad_date",
        '{"applied_on": "0000-01-01", "features": {}}': "bad_date",
        '{"applied_on": 20250105, "features": {}}': "bad_date",
        '{"Applied_On": "2025-01-05", "features": {}}': "bad_date",
        '{"applied_on": "2025-01-05", "features": "{}"}': "no_features",
        '{"applied_on": "2025-01-05", "features": {}, "features": 1}': "no_features",
    }
    deliveries = [
        (request_id, datetime(2025, 1, 9), payload)
        for request_id, payload in enumerate(status_by_payload)
    ]
    parsed = parse_requests(
        table("request_id int, received_at timestamp_ntz, payload string", deliveries),
        ["x"],
    )
    assert rows(parsed.accepted()) == [(0, date(2024, 2, 29), None, 1.0)]
    assert dict(rows(parsed.quarantined(), "payload", "reason")) == dict(
        list(status_by_payload.items())[1:]
    )
    assert rows(parsed.left_out()) == [
        ("bad_date", 6),
        ("bad_json", 3),
        ("no_features", 2),
    ]


def test_only_earliest_delivery_is_kept_and_types_are_not_coerced(table):
    valid_payload = '{"applied_on": "2025-01-05", "product": 5, "features": {"a": "1", "b": true, "C": 1, "d": 1, "d": -2.5}}'
    early = datetime(2025, 1, 5)
    late = datetime(2025, 1, 6)
    deliveries = [
        (1, late, "{"),
        (1, early, valid_payload),
        (1, early, valid_payload),
        (2, early, "{"),
        (2, late, valid_payload),
    ]
    parsed = parse_requests(
        table("request_id int, received_at timestamp_ntz, payload string", deliveries),
        [*"abcd"],
    )
    assert rows(parsed.accepted()) == [
        (1, date(2025, 1, 5), None, None, None, None, -2.5)
    ]
    assert rows(parsed.quarantined()) == [(2, "{", "bad_json")]
