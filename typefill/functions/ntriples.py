"""Column expressions for classifying, parsing and formatting N-Triples lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from typefill.functions import iris
from typefill.vocabulary import RDF_TYPE

MALFORMED = "malformed"

_WHITESPACE_PATTERN = r"[ \t]*+"
_TERM_PATTERN = rf'{_WHITESPACE_PATTERN}<[^<>" \t]++>'
_FINAL_DOT_PATTERN = rf"\.{_WHITESPACE_PATTERN}\z"

_LINK_PATTERN = rf"\A{_TERM_PATTERN}{_TERM_PATTERN}{_TERM_PATTERN}{_WHITESPACE_PATTERN}{_FINAL_DOT_PATTERN}"
_LITERAL_PATTERN = (
    rf'(?s)\A{_TERM_PATTERN}{_TERM_PATTERN}{_WHITESPACE_PATTERN}".*{_FINAL_DOT_PATTERN}'
)
_BLANK_NODE_PATTERN = rf"(?s)\A(?:{_TERM_PATTERN}{_TERM_PATTERN})?{_WHITESPACE_PATTERN}_:.*{_FINAL_DOT_PATTERN}"
_BLANK_LINE_PATTERN = rf"\A{_WHITESPACE_PATTERN}\z"


def is_comment(line: Column) -> Column:
    return line.startswith("#")


def is_link(line: Column) -> Column:
    """Check whether the line consists of exactly three IRIs and a final dot."""
    return line.rlike(_LINK_PATTERN)


def extract_term(link: Column, position: int) -> Column:
    """Extract the IRI at the 1-based `position` of a link line, without its angle brackets."""
    return F.substring_index(F.substring_index(link, ">", position), "<", -1)


def line_kind(line: Column) -> Column:
    """Classify the line as comment, blank, link, literal, blank_node or malformed."""
    return (
        F.when(is_comment(line), "comment")
        .when(line.rlike(_BLANK_LINE_PATTERN), "blank")
        .when(is_link(line), "link")
        .when(line.rlike(_LITERAL_PATTERN), "literal")
        .when(line.rlike(_BLANK_NODE_PATTERN), "blank_node")
        .otherwise(MALFORMED)
    )


def format_type_statement(resource: Column, type_: Column) -> Column:
    """Format an `rdf:type` triple for the resource. The result is always a valid link line."""
    return F.concat(
        F.lit("<"),
        iris.escape(resource),
        F.lit(f"> <{RDF_TYPE}> <"),
        iris.escape(type_),
        F.lit("> ."),
    )
