"""DuckDB CTEs and expressions shared by the reference SQL queries."""

from typefill.sources.tables import TYPE_PREDICATE
from typefill.vocabulary import RDF_TYPE


def decoded(expr: str) -> str:
    """Return a SQL expression that decodes the Unicode escapes in `expr`, token by token."""
    surrogate_pair = r"\\u[dD][89abAB][[:xdigit:]]{2}\\u[dD][c-fC-F][[:xdigit:]]{2}"
    first_unit, second_unit = (
        f"('0x' || token[{start}:{start + 3}])::INT" for start in (3, 9)
    )
    return rf"""
        CASE WHEN NOT contains({expr}, '\u') THEN {expr} ELSE array_to_string(list_transform(
            regexp_extract_all({expr}, '(?s){surrogate_pair}|\\u[[:xdigit:]]{{4}}|.'),
            lambda token: CASE
                WHEN length(token) = 1 THEN token
                WHEN length(token) = 12
                    THEN chr(65536 + ({first_unit} - 55296) * 1024 + {second_unit} - 56320)
                WHEN {first_unit} BETWEEN 55296 AND 57343 THEN token
                ELSE chr({first_unit}) END), '') END"""


def _escape_iri_sql(expr: str) -> str:
    return rf"""
        array_to_string(list_transform(regexp_extract_all({expr}, '(?s).'), lambda c:
            CASE WHEN unicode(c) <= 32 OR c IN ('<', '>', '"')
                 THEN printf('\u%04X', unicode(c)) ELSE c END), '')"""


TYPE_LINE_EXPR = f"'<' || {_escape_iri_sql('resource')} || '> <{RDF_TYPE}> <' || {_escape_iri_sql('type')} || '> .'"

TERM_PATTERN = r'[ \t]*<([^<>" \t]+)>'
LINK_PATTERN = rf"^{TERM_PATTERN}{TERM_PATTERN}{TERM_PATTERN}[ \t]*\.[ \t]*$"

LOADED_CTES = """
    edges AS (
        SELECT * FROM graph_edges WHERE subject <> '' AND predicate <> '' AND object <> ''),
    assertions AS (SELECT * FROM type_assertions WHERE resource <> '' AND type <> '')"""

# Split the `statements` table into `edges` and `assertions`.
SPLIT_CTES = """
    edges AS (
        SELECT lang, subject, predicate, object FROM statements WHERE dataset = 'properties'),
    assertions AS (
        SELECT lang, subject AS resource, object AS type FROM statements WHERE dataset = 'types')"""

LINKS_CTE = f"""
    links AS (
        SELECT lang, dataset,
               unnest(regexp_extract(value, '{LINK_PATTERN}', ['subject', 'predicate', 'object']))
        FROM dump_lines
        WHERE dataset IN ('properties', 'types') AND regexp_matches(value, '{LINK_PATTERN}'))"""

DUMP_STATEMENTS_CTES = f"""{LINKS_CTE},
    statements AS (
        SELECT lang, dataset, {decoded("subject")} AS subject,
               CASE WHEN dataset = 'properties' THEN {decoded("predicate")} END AS predicate,
               {decoded("object")} AS object
        FROM links)"""

_FIELD_PATTERN = r"(?s)^(''(?:\\.|[^\\])*?''|[^'',][^,]*)(?:,|$)"
_UNQUOTE_EXPR = r"""
    array_to_string(list_transform(regexp_extract_all(field[2:-2], '(?s)\\[''\\nr]|.'), lambda c:
        CASE c WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) ELSE c[-1] END), '')"""

CSV_STATEMENTS_CTES = rf"""
    records AS (
        WITH RECURSIVE parts AS (
            SELECT lang, dataset, []::VARCHAR[] AS fields, value AS rest FROM csv_lines
            UNION ALL
            SELECT lang, dataset,
                   list_append(fields, CASE WHEN field[1] = ''''
                       THEN {_UNQUOTE_EXPR} ELSE field END),
                   rest[length(field) + 2:]
            FROM (SELECT *, regexp_extract(rest, '{_FIELD_PATTERN}', 1) AS field FROM parts)
            WHERE field NOT IN ('', '''''') AND len(fields) < 3)
        SELECT * FROM parts),
    statements AS (
        SELECT lang, dataset, fields[1] AS subject,
               CASE WHEN dataset = 'properties' THEN fields[2] END AS predicate,
               fields[-1] AS object
        FROM records
        WHERE len(fields) = CASE dataset WHEN 'properties' THEN 3 WHEN 'types' THEN 2 END)"""

CHANGES_CTE = f"""
    changes AS (
        SELECT DISTINCT *,
               CASE WHEN predicate = '{TYPE_PREDICATE}' THEN 'types' ELSE 'properties' END
                   AS dataset
        FROM triple_changes
        WHERE change_kind IN ('add', 'delete') AND changed_at IS NOT NULL
          AND subject <> '' AND predicate <> '' AND object <> ''),
    deciding AS (
        SELECT * FROM changes
        QUALIFY row_number() OVER (
            PARTITION BY lang, subject, predicate, object
            ORDER BY changed_at DESC, change_id DESC) = 1)"""

# The statements after applying the change feed, with duplicates kept as separate rows.
EDITED_STATEMENTS_CTES = f"""{CHANGES_CTE},
    statements AS (
        WITH {LOADED_CTES},
        loaded AS (
            SELECT lang, 'properties' AS dataset, subject, predicate, object FROM edges
            UNION ALL
            SELECT lang, 'types', resource, '{TYPE_PREDICATE}', type FROM assertions)
        SELECT * FROM loaded ANTI JOIN deciding USING (lang, dataset, subject, predicate, object)
        UNION ALL
        SELECT lang, dataset, subject, predicate, object FROM deciding WHERE change_kind = 'add')"""

ENDS_CTES = """
    ends AS (
        SELECT lang, subject AS resource, predicate, 0 AS outin FROM edges
        UNION ALL
        SELECT lang, object, predicate, 1 FROM edges),
    frequencies AS (SELECT *, count(*) AS tf FROM ends GROUP BY ALL),
    asserted AS (SELECT DISTINCT * FROM assertions),
    resources AS (
        SELECT lang, resource, count(*) AS degree, bool_or(mark IS NOT NULL) AS is_typed
        FROM ends
        LEFT JOIN (SELECT DISTINCT lang, resource, 1 AS mark FROM assertions) USING (lang, resource)
        GROUP BY ALL),
    untyped AS (SELECT lang, resource FROM resources WHERE NOT is_typed)"""


def model(endpoints: str = "ends", assertions: str = "assertions") -> str:
    """Return `priors`, `distributions`, `weights` and `votes` CTEs over unaggregated endpoints."""
    return f"""
    priors AS (
        SELECT lang, type, count(*) AS type_count, count(*) / any_value(n) AS probability
        FROM {assertions}
        LEFT JOIN (SELECT lang, count(DISTINCT resource) AS n FROM {endpoints} GROUP BY ALL) USING (lang)
        GROUP BY ALL),
    distributions AS (
        SELECT lang, predicate, outin, type,
               sum(copies)::BIGINT AS n_matches, n_matches / any_value(n) AS percentage
        FROM (SELECT *, count(*) OVER (PARTITION BY lang, predicate, outin) AS n FROM {endpoints})
        JOIN (SELECT *, count(*) AS copies FROM {assertions} GROUP BY ALL) USING (lang, resource)
        GROUP BY lang, predicate, outin, type),
    weights AS (
        SELECT lang, predicate, outin, sum(pow(percentage - probability, 2)) AS weight
        FROM distributions JOIN priors USING (lang, type)
        GROUP BY ALL),
    votes AS (SELECT * FROM distributions JOIN weights USING (lang, predicate, outin))"""


SCORE_EXPR = "round(sum(tf * percentage * weight) / nullif(sum(tf * weight), 0), 9)"

SCORES_CTES = f"""
    evidence AS (SELECT * FROM frequencies JOIN votes USING (lang, predicate, outin)),
    scores AS (SELECT lang, resource, type, {SCORE_EXPR} AS score FROM evidence GROUP BY ALL),
    candidates AS (
        SELECT * FROM scores SEMI JOIN untyped USING (lang, resource) WHERE score >= 0.05),
    accepted AS (SELECT * FROM candidates WHERE score >= 0.7)"""

# The full inference pipeline, from `edges` and `assertions` to `accepted`.
INFERENCE_CTES = f"{ENDS_CTES}, {model()}, {SCORES_CTES}"
GRAPH_CTES = f"{LOADED_CTES}, {INFERENCE_CTES}"

# `votes` fitted on the loaded release, used to score other edges.
LOADED_VOTES_CTE = f"votes AS (WITH {GRAPH_CTES} SELECT * FROM votes)"

DEGREE_FROM_EXPR = "(1::BIGINT << (length(bin(degree)) - 1))"


def resolved_redirects_sql(redirects: str) -> str:
    """Return the `resolved` CTE, which follows each redirect chain until it ends or cycles."""
    return f"""
    resolved AS (
        WITH RECURSIVE pointers AS (
            SELECT lang, resource, min(redirects_to) AS target FROM {redirects}
            WHERE resource <> '' AND redirects_to <> ''
            GROUP BY ALL),
        walks AS (
            SELECT lang, resource, target, [resource] AS passed FROM pointers
            UNION ALL
            SELECT w.lang, w.resource, p.target, list_append(passed, p.resource)
            FROM walks w JOIN pointers p ON p.lang = w.lang AND p.resource = w.target
            WHERE NOT list_contains(passed, p.resource)),
        finished AS (
            SELECT w.lang, w.resource, w.target AS final_target, len(passed)::INT AS hops
            FROM walks w ANTI JOIN pointers p ON p.lang = w.lang AND p.resource = w.target)
        SELECT lang, resource, final_target, hops
        FROM pointers LEFT JOIN finished USING (lang, resource))"""
