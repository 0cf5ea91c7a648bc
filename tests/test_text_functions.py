"""Test escaping, N-Triples lines and CSV records. The malformed inputs are synthetic."""

import unicodedata
from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_rows import EDGE_CASE_IRIS
from tests.support import assert_same_rows, read_records, rows, make_input_df
from typefill.functions import buckets, csv_records, iris, ntriples
from typefill.operators import ingest
from typefill.queries.audits import iri_case_collisions
from typefill.vocabulary import RDF_TYPE

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

ESCAPE_FRAGMENTS = [
    "\\",
    "\\u",
    "u",
    "0041",
    "00e9",
    "\\uD83D",
    "\\ude00",
    "\\u005C",
    "\\u0000",
    '"',
]
CSV_FRAGMENTS = ["'", ",", "\\", "','", "a", "é", " ", "\\u000A", "n", "\\r"]


def text_batch_strategy(fragments):
    """Return a strategy for batches of strings, so that one Spark job checks many inputs."""
    text_strategy = st.lists(st.sampled_from(fragments), min_size=1, max_size=12).map(
        "".join
    )
    return st.lists(text_strategy, min_size=100, max_size=100)


def evaluate(spark, column_fn, values):
    result_df = spark.createDataFrame(pa.table({"value": values})).select(
        column_fn(F.col("value"))
    )
    return [value for (value,) in rows(result_df)]


def test_unescape_examples(spark):
    cases = {
        r"Caf\u00E9\u00e9": "Caféé",
        r"\uD83D\uDE00": "\U0001f600",
        r"\uD83D\uD83D\uDE00\uDE00": "\\uD83D\U0001f600\\uDE00",
        r"\U0001F600_\u00E9": r"\U0001F600_é",
        r"\u005Cu0041": r"\u0041",
        r"\\u0041": r"\A",
        r"nul\u006C": "null",
        '"\t\\n\\u12\\u0022\\': '"\t\\n\\u12"\\',
        "": "",
        None: None,
    }
    assert evaluate(spark, iris.unescape, list(cases)) == list(cases.values())


@HYPOTHESIS_SETTINGS
@given(text_batch_strategy([*ESCAPE_FRAGMENTS, "\n", "'", "\U0001f600"]))
def test_unescape_matches_reference_implementation(spark, values):
    assert evaluate(spark, iris.unescape, values) == list(
        map(brute_force.unescape, values)
    )


def test_long_strings_are_not_truncated(spark):
    values = [
        "x" * offset + "\\uD83D\\uDE00\U0001f600é'" * 30_000 for offset in range(6)
    ]
    assert evaluate(spark, iris.unescape, values) == list(
        map(brute_force.unescape, values)
    )

    def round_trip_csv(value):
        return csv_records.unquote(
            csv_records.extract_leading_fields(csv_records.quote(value))[0]
        )

    assert evaluate(spark, round_trip_csv, values) == values


def test_exported_statements_round_trip_through_ingest(spark):
    resources = [iri for iri in EDGE_CASE_IRIS if "\\u" not in iri]
    lines = evaluate(
        spark, lambda iri: ntriples.format_type_statement(iri, F.lit("a b")), resources
    )
    statements_df = ingest.extract_decoded_statements(
        make_input_df(
            spark, "dump_lines", [("en", "properties", line) for line in lines]
        )
    )
    expected = [
        ("en", "properties", resource, RDF_TYPE, "a b") for resource in resources
    ]
    assert_same_rows(statements_df, expected)


def test_only_unsafe_characters_are_escaped(spark):
    escaped = evaluate(spark, iris.escape, ['<é "\U0001f600\\\n>'])
    assert escaped == ["\\u003Cé\\u0020\\u0022\U0001f600\\\\u000A\\u003E"]


def test_classifies_ntriples_lines(spark):
    cases = {
        "# <a> <p> <b> .": "comment",
        "": "blank",
        " \t": "blank",
        "<a> <p> <b> .": "link",
        "\t<a><p><b>. ": "link",
        '<a> <p> "b"@en .': "literal",
        '<a> <p> "a> <b" .': "literal",
        '<a> <p> "1"^^<int> .': "literal",
        "_:a <p> <b> .": "blank_node",
        "<a> <p> _:b .": "blank_node",
        "<a> <p>": "malformed",
        "<a b> <p> <c> .": "malformed",
        "<a> <p> <b> <g> .": "malformed",
        "<a> <p> <b> . x": "malformed",
        "<a> <p> <b> .\u2028": "malformed",
    }
    assert evaluate(spark, ntriples.line_kind, list(cases)) == list(cases.values())


@HYPOTHESIS_SETTINGS
@given(text_batch_strategy(CSV_FRAGMENTS))
@example(
    [r"'O\'Neil','Paris,_Texas'", "'O'Fallon,_Illinois','b'", "'Workers'',b", "a", ""]
)
def test_loaded_and_rejected_csv_lines_match_reference_parser(spark, values):
    lines_df = make_input_df(
        spark, "csv_lines", [("en", "types", value) for value in values]
    )
    parsed = [(value, brute_force.parse_csv_fields(value, 2)) for value in values]
    loaded_df = ingest.extract_csv_statements(lines_df).select("subject", "object")
    assert_same_rows(loaded_df, [fields for _, fields in parsed if fields])
    rejected_df = ingest.get_rejected_csv_lines(lines_df).select("value")
    assert_same_rows(rejected_df, [[value] for value, fields in parsed if not fields])


def test_rejects_lines_from_unknown_dataset(spark):
    lines_df = make_input_df(spark, "csv_lines", [("en", "labels", "a,b,c")])
    assert ingest.extract_csv_statements(lines_df).count() == 0
    assert ingest.get_rejected_csv_lines(lines_df).count() == 1


@HYPOTHESIS_SETTINGS
@given(text_batch_strategy([*CSV_FRAGMENTS, "\n", "\r", "u000D"]))
def test_csv_quoting_round_trips_any_string(spark, values):
    def round_trip_csv(value):
        fields = csv_records.extract_leading_fields(
            csv_records.format_record(value, value)
        )
        return csv_records.unquote(fields[1])

    assert evaluate(spark, round_trip_csv, values) == values


def test_power_of_two_floor(spark):
    numbers = [1, 2, 3, 7, 8, 2**29, 2**49 - 1, 2**53 + 1]
    expected = [1 << (number.bit_length() - 1) for number in numbers]
    assert evaluate(spark, buckets.power_of_two_floor, numbers) == expected


def test_rounding_is_half_up_at_any_magnitude(spark):
    cases = {
        0.7 - 1e-15: 0.7,
        1 / 1024: 0.000976563,
        3 / 1024: 0.002929688,
        0.0: 0.0,
        1e12: 1e12,
    }
    assert evaluate(spark, buckets.rounded, list(cases)) == list(cases.values())


def test_case_collisions(spark, tables):
    def normalize_iri(iri):
        decomposed = unicodedata.normalize("NFD", iri)
        return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()

    resources = brute_force.compute_profiles(read_records(tables, "graph_edges"))
    typed_resources = brute_force.types(read_records(tables, "type_assertions"))
    group_sizes = Counter((lang, normalize_iri(iri)) for lang, iri in resources)
    expected = [
        (
            lang,
            iri,
            normalize_iri(iri),
            group_sizes[lang, normalize_iri(iri)],
            (lang, iri) in typed_resources,
        )
        for lang, iri in resources
        if group_sizes[lang, normalize_iri(iri)] > 1
    ]
    assert ("xa", "x:CAFE", "x:cafe", 3, False) in expected
    assert_same_rows(iri_case_collisions(spark, tables), expected)
