"""Test ontology jobs against a pure-Python reference and with high type cardinality."""

from collections import defaultdict

from tests.support import (
    assert_same_rows,
    parse_rows,
    read_records,
    rows,
    run_sql,
    make_input_df,
    read_text_lines,
    write_tables,
)
from typefill.operators.ontology import type_implications
from typefill.queries.inference import COMPLETE_TYPES_SQL
from typefill.queries.ontology import publish_consistent_types


def reference_resolve_types(accepted, axioms):
    subclass_pairs = [
        (term, other) for term, axiom, other in axioms if axiom == "subclass_of"
    ]
    disjoint_pairs = [
        {a, b} for a, axiom, b in axioms if axiom == "disjoint_with" and a != b
    ]
    resource_types, outcomes = defaultdict(set), {}
    for lang, resource, type_, score in sorted(
        accepted, key=lambda r: (-r[3], r[2].encode())
    ):
        closure = resource_types[lang, resource] | {type_}
        while (
            new_parents := {
                parent for child, parent in subclass_pairs if child in closure
            }
            - closure
        ):
            closure |= new_parents
        is_consistent = not any(pair <= closure for pair in disjoint_pairs)
        if is_consistent:
            resource_types[lang, resource] = closure
        outcomes[lang, resource, type_] = (
            "kept" if is_consistent else "withdrawn",
            score,
        )
    implied = {
        (*key, type_): ("implied", None)
        for key in resource_types
        for type_ in resource_types[key]
    }
    return [(*pair, *outcome) for pair, outcome in (implied | outcomes).items()]


def test_consistent_types_are_published_and_overwritten_on_rerun(
    spark, tables, tmp_path
):
    accepted = rows(run_sql(tables, COMPLETE_TYPES_SQL))
    expected = reference_resolve_types(
        accepted, read_records(tables, "ontology_axioms")
    )
    assert {row[3] for row in expected} == {"kept", "withdrawn", "implied"}
    assert_same_rows(publish_consistent_types(spark, tables, str(tmp_path)), expected)
    n_withdrawn = spark.read.parquet(f"{tmp_path}/withdrawn_types").count()
    assert n_withdrawn == sum(row[3] == "withdrawn" for row in expected)
    assert len(read_text_lines(tmp_path / "ntriples")) == len(expected) - n_withdrawn

    empty_data_dir = write_tables(tmp_path / "nothing")
    assert rows(publish_consistent_types(spark, empty_data_dir, str(tmp_path))) == []
    assert read_text_lines(tmp_path / "ntriples") == []


def test_implications_handle_resource_with_thousands_of_types(spark):
    shared_types = [f"Shared{n}" for n in range(70)]
    records = [("en", f"r{n}", type_) for n in range(5) for type_ in shared_types]
    records += [("en", "r0", f"Rare{n}") for n in range(20_000)] + parse_rows(
        "other Shared0"
    )
    axioms_df = make_input_df(spark, "ontology_axioms", [])
    implications_df = type_implications(
        make_input_df(spark, "type_assertions", records), axioms_df
    )
    expected = [
        ("en", a, b, 5, 1.0, False)
        for a in shared_types[1:]
        for b in shared_types
        if a != b
    ]
    assert_same_rows(implications_df, expected)
