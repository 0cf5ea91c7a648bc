"""Column expressions for decoding, encoding, hashing and comparing IRIs."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_UNICODE_ESCAPE_PATTERN = r"\\u[0-9a-fA-F]{4}"

# Escape patterns, without the leading backslash, for non-surrogates and high and low surrogates.
_NON_SURROGATE_PATTERN = r"u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
_HIGH_SURROGATE_PATTERN = r"u[dD][89abAB][0-9a-fA-F]{2}"
_LOW_SURROGATE_PATTERN = r"u[dD][c-fC-F][0-9a-fA-F]{2}"
_LITERAL_BACKSLASH_PATTERN = rf"\\(?!{_NON_SURROGATE_PATTERN}|{_HIGH_SURROGATE_PATTERN}\\{_LOW_SURROGATE_PATTERN}|(?<=\\{_HIGH_SURROGATE_PATTERN}\\){_LOW_SURROGATE_PATTERN})"

# Characters that are not allowed inside the angle brackets of an N-Triples term.
_UNSAFE_CHAR_PATTERN = r'[\x00-\x20"<>]'

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def hash_iri(iri: Column | str) -> Column:
    """Return a fixed-width key for an IRI: the MD5 of its UTF-8 bytes in lowercase hex."""
    return F.md5(iri)


def hash_term(*cols: Column | str) -> Column:
    """Return an internal 64-bit surrogate key for a predicate end or a type.

    The probability of any collision among a million terms is about 3e-8. Resources are too
    numerous for that bound to hold, so this hash is never used for them.
    """
    return F.xxhash64(*cols)


def has_escape(iri: Column) -> Column:
    return iri.rlike(_UNICODE_ESCAPE_PATTERN)


def has_wide_character(iri: Column) -> Column:
    """Return whether the IRI contains a supplementary character (above U+FFFF)."""
    return iri.rlike(r"[\x{10000}-\x{10FFFF}]")


def unescape(iri: Column) -> Column:
    r"""Decode each `\uXXXX` once, leaving unpaired surrogates and other backslashes unchanged.

    JSON strings use the same escapes, so decoding is delegated to the JVM's JSON parser after
    escaping all double quotes and literal backslashes.
    """
    json_escaped = F.regexp_replace(iri, f'"|{_LITERAL_BACKSLASH_PATTERN}', r"\\$0")
    decoded = F.get_json_object(
        F.concat(F.lit('["'), json_escaped, F.lit('"]')), "$[0]"
    )
    return F.when(iri.contains("\\u"), decoded).otherwise(iri)


def escape(iri: Column) -> Column:
    r"""Escape only angle brackets, double quotes, spaces and control characters as `\uXXXX`."""

    def escape_character(character: Column) -> Column:
        unicode_escape = F.format_string("\\u%04X", F.ascii(character))
        return F.when(character.rlike(_UNSAFE_CHAR_PATTERN), unicode_escape).otherwise(
            character
        )

    characters = F.regexp_extract_all(iri, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, escape_character), "")
    return F.when(iri.rlike(_UNSAFE_CHAR_PATTERN), escaped).otherwise(iri)


def extract_host(iri: Column) -> Column:
    """Return the ASCII-lowercased host after the first `://`, or an empty string if absent."""
    host = F.regexp_extract(iri, "://([^/?#:]*)", 1)
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def strip_accents(iri: Column) -> Column:
    """Normalize to NFD and remove nonspacing marks using two Arrow kernels."""

    @F.arrow_udf("string")
    def strip_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"\p{Mn}", ""
        )

    return strip_marks(iri)
