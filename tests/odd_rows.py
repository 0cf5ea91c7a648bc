"""Synthetic edge-case rows for the tests, many of them deliberately malformed.

Edition `xa` has every kind of data, `xb` has edges but no type assertions, `xc` has type
assertions but no edges, and `xd` appears only in `language_editions`.
"""

from datetime import timedelta

from tests.support import START, parse_rows
from typefill.sources.tables import TYPE_PREDICATE

EDGE_CASE_IRIS = [
    "x:O'Neil",
    "x:Workers'",
    "x:a','b",
    "x:back\\slash\\",
    'x:"quoted" <and> spaced\t',
    "x:line\nbreak\r",
    "x:Caf\u00e9",
    "x:Cafe\u0301",
    "x:CAFE",
    "x:Caf\\u00E9",
    "x:\\u005Cu0041",
    "x:\\u000A",
    "x:\\uD83D\\uDE00\\uD83D",
    "x:\U0001f600",
    "x:\uffee",
    "x:" + "long" * 300,
    "HTTP://Example.ORG:80/x",
    "null",
]

GRAPH_EDGES = [
    *[("xa", f"x:s{n}", "x:p", "x:hub") for n in range(60)],
    *[("xa", iri, "x:p", "x:hub") for iri in EDGE_CASE_IRIS],
    *[("xa", "x:s1", "x:q", iri) for iri in EDGE_CASE_IRIS],
    *parse_rows(
        "x:loop x:p x:loop, x:s2 x:p x:hub, x:s2 x:p x:hub, x:alias x:p x:alias2", "xa"
    ),
    ("xa", "x:s3", TYPE_PREDICATE, "x:T"),
    ("xa", None, "x:p", "x:lost"),
    ("xa", "x:lost", "", "x:hub"),
    ("xa", "x:lost", "x:p", None),
    *parse_rows("x:s1 x:p x:hub, x:only x:p x:only", "xb"),
]

TYPE_ASSERTIONS = [
    *[
        ("xa", f"x:s{n}", type_)
        for n in range(60)
        for type_ in ("x:T", "x:Same", "x:Top >")
    ],
    *parse_rows(
        "x:s1 x:T, x:s1 x:T, x:s4 x:Not, x:hub x:Hub, x:unlinked x:T, x:unlinked x:Not",
        "xa",
    ),
    ("xa", "x:loop", None),
    ("xa", "x:loop", ""),
    ("xa", None, "x:T"),
    *parse_rows("x:s1 x:T, x:loop x:T", "xc"),
]

_DUMP_LINES = [
    *[f"<x:s{n}> <x:p> <x:hub> ." for n in range(30)],
    "<x:s1> <x:p> <x:hub> .",
    "\t<x:O'Neil,'><x:p>\t<x:hub>. \t",
    r"<x:a\u000Ab\u000d\u0000> <x:p> <x:back\> .",
    r"<x:\u005Cu000A\\u0041> <x:\u0070> <x:\uD83D\uDE00\uDE00\U0001F600\u12> .",
    r"<x:a\u003E\u0020\u0022\u0027> <x:p> <X:hub> .",
    "<x:s1> <x:p> <x:hub> .\u2028",
    "<x:\u2028\u0085> <x:p> <x:hub> .",
    "# <x:s1> <x:p> <x:hub> .",
    " # not a comment",
    "",
    " \t",
    '<x:s1> <x:p> "a> <b" .',
    '<x:s1> <x:p> "\u2028"^^<x:int> . ',
    '<x:s1> <x:p> "cut',
    "_:b <x:p> <x:hub> .",
    "<x:s1> <x:p> _:b .",
    "<x:s1> <x:p> <> .",
    "<x:s1> <x:p> <x:hub> <x:graph> .",
    "<x:s1> <x:p> <x:hub> . # remark",
    "<x:s1> <x:p>",
]

DUMP_LINES = [
    *[("xa", "properties", line) for line in _DUMP_LINES],
    *[("xa", "types", f"<x:s{n}> <{TYPE_PREDICATE}> <x:T> .") for n in range(28)],
    ("xa", "types", "<x:s28> <x:other> <x:T> ."),
    ("xb", "properties", "<x:s1> <x:p> <x:hub> ."),
    ("xc", "types", "# nothing but a comment"),
]

_CSV_LINES = [
    *[f"'x:s{n}','x:p','x:hub'" for n in range(30)],
    r"'x:O\'Neil','x:p','x:Paris,_Texas'",
    "'x:O'Fallon,_Illinois',x:p,'x:Workers''",
    r"'x:a\\','x:p','x:\u00E9\n\u000A'",
    r"x:bare\',x:p, 'x:hub'",
    "'x:a <b>\"','x:p','x:hub','surplus",
    "''','x:p',x:hub,",
    r"'x:a','x:p','x:never\'",
    "'x:a','','x:hub'",
    "'',x','x:p','x:hub'",
    ",x:p,x:hub",
    "'x:a','x:p'",
    "",
]

CSV_LINES = [
    *[("xa", "properties", line) for line in _CSV_LINES],
    *[("xa", "types", f"x:s{n},'x:T'") for n in range(29)],
    ("xa", "types", "x:lonely"),
    ("xb", "properties", "x:s1,x:p,x:hub"),
]


def _make_change_row(id_offset, operation, triple, offset_minutes, delay=0.0):
    changed_at = START + timedelta(minutes=offset_minutes)
    published_at = changed_at + timedelta(minutes=delay)
    return (1_000_000 + id_offset, "xa", operation, *triple, changed_at, published_at)


_MINUTES_PER_DAY = 24 * 60

TRIPLE_CHANGES = [
    _make_change_row(1, "add", ("x:s2", "x:p", "x:hub"), 0),
    _make_change_row(2, "delete", ("x:s1", TYPE_PREDICATE, "x:T"), 0, delay=60),
    _make_change_row(3, "delete", ("x:s3", TYPE_PREDICATE, "x:T"), 0, delay=60.001),
    _make_change_row(5, "delete", ("x:new", "x:p", "x:hub"), 30),
    _make_change_row(
        4, "add", ("x:new", "x:p", "x:hub"), 30, delay=20 * _MINUTES_PER_DAY
    ),
    _make_change_row(6, "add", ("x:new", "x:p", "x:s9"), 0),
    _make_change_row(6, "add", ("x:new", "x:p", "x:s9"), 0),
    _make_change_row(7, "add", ("x:new", "x:r", "x:s9"), 90),
    _make_change_row(
        8, "add", ("x:new", "x:r", "x:s8"), 60, delay=15 * _MINUTES_PER_DAY
    ),
    _make_change_row(9, "add", ("x:punctual", "x:p", "x:hub"), 0),
    _make_change_row(
        10,
        "add",
        ("x:punctual", TYPE_PREDICATE, "x:T"),
        _MINUTES_PER_DAY,
        delay=18 * _MINUTES_PER_DAY,
    ),
    _make_change_row(11, "delete", ("x:loop", "x:p", "x:loop"), 5),
    _make_change_row(12, "delete", ("x:CAFE", "x:absent", "x:nowhere"), 5),
    _make_change_row(13, "delete", ("x:hub", TYPE_PREDICATE, "x:Hub"), 5),
    _make_change_row(14, "Add", ("x:s5", "x:p", "x:s6"), 5),
    _make_change_row(15, "add", ("x:s5", "", "x:s6"), 5),
    _make_change_row(16, "add", (None, "x:p", "x:s6"), 5),
    (1_000_017, "xa", "add", "x:s5", "x:p", "x:s6", None, START),
]

LANGUAGE_LINKS = [
    *parse_rows(
        "x:loop xc x:loop, x:loop xc x:loop, x:loop xc x:s1, x:loop xa x:s1", "xa"
    ),
    *parse_rows("x:loop xa x:loop, x:self xc x:self", "xc"),
    *parse_rows("x:only xa x:s4, x:only xa x:unknown", "xb"),
    ("xa", "x:CAFE", None, "x:s1"),
    ("xa", "x:CAFE", "", "x:s1"),
    ("xa", "x:CAFE", "xc", ""),
]

RESOURCE_REDIRECTS = [
    *parse_rows(
        "x:alias x:alias2, x:alias2 x:s1, x:alias2 x:s1, x:self x:self, x:in x:self",
        "xa",
    ),
    *parse_rows("x:c1 x:c2, x:c2 x:c3, x:c3 x:c1, x:Caf\\u00e9 x:CAFE", "xa"),
    ("xa", "x:two", "x:\U0001f600"),
    ("xa", "x:two", "x:\uffee"),
    ("xa", "x:s1", ""),
    ("xa", "x:s1", None),
    ("xb", "x:s1", "x:alias"),
]

TYPE_REVIEWS = [
    (1_000_000 + id_offset, "xa", resource, "x:T", 1, is_correct, START)
    for id_offset, resource, is_correct in [
        (1, "x:loop", True),
        (1, "x:loop", True),
        (2, "x:loop", False),
        (3, "x:CAFE", None),
        (4, "null", False),
        (5, "x:s1", True),
    ]
]

ONTOLOGY_AXIOMS = [
    ("x:T", "subclass_of", "x:Same"),
    ("x:Same", "subclass_of", "x:T"),
    ("x:Same", "subclass_of", "x:Unused"),
    ("x:Unused", "subclass_of", "x:Top >"),
    ("x:Hub", "subclass_of", "x:Hub"),
    ("x:Not", "disjoint_with", "x:Unused"),
    ("x:Unused", "disjoint_with", "x:Not"),
    ("x:T", "disjoint_with", "x:T"),
    ("x:p", "domain", "x:T"),
    ("x:p", "domain", "x:T"),
    ("x:p", "range", "x:T"),
]

TABLES = {
    "graph_edges": GRAPH_EDGES,
    "type_assertions": TYPE_ASSERTIONS,
    "dump_lines": DUMP_LINES,
    "csv_lines": CSV_LINES,
    "triple_changes": TRIPLE_CHANGES,
    "language_links": LANGUAGE_LINKS,
    "resource_redirects": RESOURCE_REDIRECTS,
    "type_reviews": TYPE_REVIEWS,
    "ontology_axioms": ONTOLOGY_AXIOMS,
    "language_editions": [("xa", "x:"), ("xd", "x:")],
}
