"""Query tests on small synthetic graphs with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

import pytest

from tests.support import START, assert_same_rows, parse_rows, rows, write_tables
from typefill.queries import catalog


def graph(edges, assertions="", **extra_tables):
    return {
        "graph_edges": parse_rows(edges),
        "type_assertions": parse_rows(assertions),
        **extra_tables,
    }


def make_axiom_tables(text):
    return {"ontology_axioms": [row[1:] for row in parse_rows(text)]}


def make_dump_rows(**datasets):
    return [
        ("en", dataset, "<{}> <{}> <{}> .".format(*row[1:]))
        for dataset, statements in datasets.items()
        for row in parse_rows(statements)
    ]


def make_english_rows(*records):
    return [("en", *record) for record in records]


def md5_key(iri):
    return md5(iri.encode()).hexdigest()


# Eight resources. Subjects of p and objects of r are 3/4 T and 1/4 U (weight 10/64); subjects of
# q are 1/2 V (weight 4/64). Expected scores: T 0.75, V 0.5, U 0.25 for u; T 0.75, U 0.25 for w.
STAR_EDGES = "a p x, b p x, c p x, u p x"
EDGES = f"{STAR_EDGES}, u q y, d q y, y r a, y r b, y r c, y r w"
TYPES = "a T, b T, c T, a U, d V, lone V"
BASE_TABLES = graph(EDGES, TYPES)

# The holdout set is a and h. In the training set, the subjects of p are 3/4 T and 1/4 U.
HOLDOUT_TABLES = graph(
    "b p x, c p x, e p x, d p x, a p x, h p x, h p x", "b T, c T, e T, d U, a T, h U"
)

LINKED_TABLES = BASE_TABLES | {
    "type_assertions": parse_rows(TYPES) + parse_rows("u1 T, u2 T, u2 Z, w1 Z", "de"),
    "language_links": parse_rows("u de u1, u de u1, w de w1, x de x1, u en a")
    + parse_rows("u2 en u", "de"),
}
JUDGEMENTS = [("u", "T", True), ("w", "T", None), ("u", "V", False)]
JUDGEMENTS += [("u", "U", True), ("u", "U", False)]
REVIEWS = [
    (n, "en", *pair, 1, verdict, START) for n, (*pair, verdict) in enumerate(JUDGEMENTS)
]
REVIEWED_TABLES = BASE_TABLES | {"type_reviews": REVIEWS + REVIEWS[-1:]}

HIERARCHY = (
    "U subclass_of T, T subclass_of Top, Top subclass_of Thing, Thing subclass_of Top"
)
KEY_ENCODING_TABLES = graph("é p E, é p E", "é T, lone T")

# Two predicate ends are 3/4 and 4/5 T, with a prior of 1/3; u occurs once with p and twice with q.
WEIGHT_P, WEIGHT_Q = (5 / 12) ** 2, (7 / 15) ** 2
SCORE_FROM_P = 0.75 * WEIGHT_P / (WEIGHT_P + 2 * WEIGHT_Q)
SCORE_FROM_Q = 2 * 0.8 * WEIGHT_Q / (WEIGHT_P + 2 * WEIGHT_Q)

EXAMPLES = {
    "encode_graph_keys": (
        KEY_ENCODING_TABLES,
        make_english_rows(
            *[("properties", md5_key("é"), md5_key("p"), md5_key("E"))] * 2,
            ("types", md5_key("é"), None, md5_key("T")),
            ("types", md5_key("lone"), None, md5_key("T")),
        ),
    ),
    "resource_dictionary": (
        KEY_ENCODING_TABLES,
        make_english_rows(("é", md5_key("é")), ("E", md5_key("E"))),
    ),
    "predicate_dictionary": (
        KEY_ENCODING_TABLES,
        make_english_rows(("p", "83878c91171338902e0fe0fb97a8c47a")),
    ),
    "type_dictionary": (KEY_ENCODING_TABLES, make_english_rows(("T", md5_key("T")))),
    "key_dictionaries": (
        KEY_ENCODING_TABLES,
        [
            (*row, md5_key(row[2]))
            for row in parse_rows("resource é, resource E, predicate p, type T")
        ],
    ),
    "keyed_type_candidates": (
        graph(STAR_EDGES, "a T, b T, c U"),
        make_english_rows(
            (md5_key("u"), md5_key("T"), "u", "T", 0.5),
            (md5_key("u"), md5_key("U"), "u", "U", 0.25),
        ),
    ),
    "subject_type_distribution": (
        BASE_TABLES,
        make_english_rows(("p", 0, "T", 0.75), ("p", 0, "U", 0.25), ("q", 0, "V", 0.5)),
    ),
    "object_type_distribution": (
        BASE_TABLES,
        make_english_rows(("r", 1, "T", 0.75), ("r", 1, "U", 0.25)),
    ),
    "complete_types_fully_normalized": (
        BASE_TABLES,
        make_english_rows(("w", "T", 0.75)),
    ),
    "complete_types_incoming_only": (BASE_TABLES, make_english_rows(("w", "T", 0.75))),
    "complete_types_after_cleaning": (
        graph(
            r"a p x, alias p x, \u0063 p x, u p x, u p x",
            "a T, b T, c T",
            resource_redirects=parse_rows("alias step, step b"),
        ),
        make_english_rows(("u", "T", 0.75)),
    ),
    "diff_releases": (
        graph(
            r"s p old, s p same, s p \u0041, quiet p o",
            dump_lines=make_dump_rows(properties="s p same, s p new, s p new, s p A"),
        ),
        parse_rows("s p new add, s p old delete"),
    ),
    "model_drift": (
        graph(
            "a p x, b p x",
            "a T",
            dump_lines=make_dump_rows(properties="a p x", types="a is U, x is V"),
        ),
        make_english_rows(("p", 0, 1 / 36, 0.25, 1.5), ("p", 1, None, 0.25, 1.0)),
    ),
    "approx_hub_resources": (
        graph("s p hub," * 1995 + "s p small," * 4 + "hub p rare"),
        make_english_rows(("hub", 1995, 2000), ("small", 4, 2000)),
    ),
    "table_quality_audit": (
        {
            "graph_edges": parse_rows(
                rf"a p b, a p b, {'x' * 1001} p \u0041, 😀 p {'x' * 1000}"
            )
            + make_english_rows(("😀", None, "b")),
            "type_assertions": make_english_rows(("a", "")),
        },
        make_english_rows(
            ("graph_edges", 5, 1, 1, 1, 1, 1), ("type_assertions", 1, 1, 0, 0, 0, 0)
        ),
    ),
    "foreign_link_hosts": (
        graph(
            "s p own:x, s p http://A.example/1, t p http://a.example:80/2, s p plain, s p plain",
            language_editions=parse_rows("own:"),
        ),
        make_english_rows(("a.example", 2, 2, 2), ("", 2, 1, 1)),
    ),
    "degree_profile": (
        BASE_TABLES,
        make_english_rows(
            (True, 1, 1, 1, 1),
            (True, 2, 3, 6, 2),
            (False, 1, 1, 1, 1),
            (False, 2, 1, 2, 2),
            (False, 4, 2, 10, 6),
        ),
    ),
    "type_link_summary": (
        graph("a p b, a p b, a p u, u q u", "a T, a T, a U, b V"),
        make_english_rows(
            ("T", "p", "V", 2),
            ("U", "p", "V", 2),
            ("T", "p", "", 1),
            ("U", "p", "", 1),
            ("", "q", "", 1),
        ),
    ),
    "predicate_signatures": (
        BASE_TABLES,
        make_english_rows(
            ("p", 3, 0, 2), ("p q", 1, 1, 0), ("q", 1, 0, 1), ("r", 1, 1, 0)
        ),
    ),
    "type_coverage_report": (
        BASE_TABLES,
        make_english_rows((8, 4, 2, 2, 2, 0.5, 0.75)),
    ),
    "iri_case_collisions": (
        graph(
            "İZMİR p izmir, ΟΔΌΣ p οδος, Ёж p еж, が p か, Straße p strasse", "izmir T"
        ),
        [
            (*row, 2, row[1] == "izmir")
            for row in parse_rows(
                "İZMİR izmir, izmir izmir, ΟΔΌΣ οδος, οδος οδος, Ёж еж, еж еж, が か, か か"
            )
        ],
    ),
    "top_types_per_resource": (
        graph(EDGES, f"{TYPES}, a W"),
        make_english_rows(
            ("u", 1, "T", 0.75),
            ("u", 2, "V", 0.5),
            ("u", 3, "U", 0.25),
            ("w", 1, "T", 0.75),
            ("w", 2, "U", 0.25),
            ("w", 3, "W", 0.25),
        ),
    ),
    "explain_inferred_types": (
        graph("a p x," * 3 + "u p x," + "a q x," * 8 + "u q x," * 2, "a T"),
        make_english_rows(
            ("u", "T", 1, "q", 0, 2, SCORE_FROM_Q, SCORE_FROM_P + SCORE_FROM_Q),
            ("u", "T", 2, "p", 0, 1, SCORE_FROM_P, SCORE_FROM_P + SCORE_FROM_Q),
        ),
    ),
    "missing_types_of_typed": (
        graph(EDGES, f"{TYPES}, u V"),
        make_english_rows(("u", "T", 0.75)),
    ),
    "suspect_type_assertions": (
        graph("a p x," * 24 + "e p x", "a T, e Odd, lone Odd"),
        make_english_rows(("e", "Odd", 0.04, 1)),
    ),
    "suspect_links": (
        graph("s p a," * 40 + "s p e," * 9 + "s p untyped", "a T, e Odd"),
        make_english_rows(("s", "p", "e", 9 / 41, 9)),
    ),
    "cross_language_type_transfer": (
        LINKED_TABLES,
        make_english_rows(("u", "T", 2, 2), ("u", "Z", 1, 2), ("w", "Z", 1, 1)),
    ),
    "cross_language_agreement": (LINKED_TABLES, make_english_rows(("de", 2, 1, 0.5))),
    # For c and u, a contributes 1/3 of the inferred type's score and b 2/3. The objects of r are
    # 3/4 T and 3/4 U, so both types are inferred for w, entirely from a.
    "trace_assertion_influence": (
        graph(
            f"{STAR_EDGES}, y r a, y r a, y r a, y r w, far s x",
            "a T, b T, b T, far T, a U",
        ),
        make_english_rows(
            ("a", "T", 2 * 1 / 3 + 1, 3), ("b", "T", 2 * 2 / 3, 3), ("a", "U", 1.0, 1)
        ),
    ),
    "holdout_threshold_sweep": (
        HOLDOUT_TABLES,
        make_english_rows(
            *[(percent, 4, 2, 2, 0.5, 1.0) for percent in range(5, 30, 5)],
            *[(percent, 2, 1, 2, 0.5, 0.5) for percent in range(30, 80, 5)],
            *[(percent, 0, 0, 2, None, 0.0) for percent in range(80, 100, 5)],
        ),
    ),
    "holdout_quality_by_degree": (
        HOLDOUT_TABLES,
        make_english_rows((1, 1, 1, 1, 1, 1.0, 1.0), (2, 1, 1, 0, 1, 0.0, 0.0)),
    ),
    # A score reaches 0.7 only when the fold containing a and h is held out.
    "cross_validate_by_type": (
        HOLDOUT_TABLES,
        make_english_rows(("T", 1, 1, 3, 1 / 3), ("U", 0, 0, 2, 0.0)),
    ),
    "learn_type_thresholds": (
        HOLDOUT_TABLES,
        [("T", 75, 1, 2 / 3, 2 / 3), ("U", 25, 1, 2 / 3, 0.0)],
    ),
    "review_sample": (REVIEWED_TABLES, make_english_rows(("T", "w", 0.75, 1))),
    "reviewed_precision": (
        REVIEWED_TABLES,
        [(2, 2, 0, 0, None), (5, 1, 1, 0, 0.0), (7, 2, 1, 1, 1.0)],
    ),
    "materialize_superclasses": (
        graph("", "a U, a Top, d V") | make_axiom_tables(HIERARCHY),
        make_english_rows(
            ("a", "U", 0),
            ("a", "T", 1),
            ("a", "Top", 0),
            ("a", "Thing", 1),
            ("d", "V", 0),
        ),
    ),
    "most_specific_inferred_types": (
        graph(
            "a p x," * 3 + "u p x," + "b q y," * 3 + "w q y",
            "a U, a Top, a Free, b Top, b Thing",
        )
        | make_axiom_tables(HIERARCHY),
        [(*row, 0.75) for row in parse_rows("u U, u Free, w Top, w Thing")],
    ),
    "disjoint_type_conflicts": (
        graph("a p x," * 3 + "u p x", "a T, a V, lone U, lone V, fine T")
        | make_axiom_tables(
            f"{HIERARCHY}, V disjoint_with Thing, Thing disjoint_with V"
        ),
        parse_rows("a Thing V asserted, lone Thing V asserted, u Thing V inferred"),
    ),
    "domain_range_entailment": (
        BASE_TABLES
        | make_axiom_tables("p domain T, p domain T, p domain Z, q range Y"),
        make_english_rows(
            ("u", "T", 1, 0.75), ("u", "Z", 1, None), ("y", "Y", 2, None)
        ),
    ),
    "induce_domains_and_ranges": (
        graph(f"{EDGES}, a s x", TYPES) | make_axiom_tables("p domain T, r range Z"),
        make_english_rows(
            ("p", 0, "T", 0.75, "confirmed"),
            ("r", 1, "T", 0.75, "differs"),
            ("s", 0, "U", 1.0, "undeclared"),
        ),
    ),
    "mine_type_implications": (
        graph("", "".join(f"r{n} U, r{n} Top," for n in range(9)) + "r9 Top, r0 Rare")
        | make_axiom_tables(HIERARCHY),
        make_english_rows(("U", "Top", 9, 1.0, True), ("Top", "U", 9, 0.9, False)),
    ),
    # W scores highest, so T is withdrawn and causes no further conflicts; Y wins the tie with Z.
    "publish_consistent_types": (
        graph("a p x," * 3 + "u p x", "a W, a W, a T, a Y, a Z, a Absurd")
        | make_axiom_tables(
            f"{HIERARCHY}, W subclass_of Wide, Thing disjoint_with Wide, T disjoint_with Y,"
            " Z disjoint_with Y, Absurd subclass_of Other, Absurd disjoint_with Other"
        ),
        make_english_rows(
            ("u", "W", "kept", 1.5),
            ("u", "Wide", "implied", None),
            ("u", "Y", "kept", 0.75),
            *[("u", type_, "withdrawn", 0.75) for type_ in ("T", "Z", "Absurd")],
        ),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries concurrently, since each one leaves the cores mostly idle."""

    def run_query(name, tables_dir):
        return rows(
            catalog()[name](spark, write_tables(tables_dir, **EXAMPLES[name][0]))
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
