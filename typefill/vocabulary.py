"""Constants and key columns for type inference."""

# The predicate of every exported type statement.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

# Values of `outin`: the direction of a link relative to the resource.
DIRECTION_OUTGOING = 0
DIRECTION_INCOMING = 1

# Minimum scores (inclusive) for a (resource, type) pair to be a candidate and to be accepted.
SCORE_FLOOR = 0.05
ACCEPT_THRESHOLD = 0.7

# Scores are rounded before any comparison, so that summation order cannot flip a decision.
SCORE_DIGITS = 9

# Values of `dataset`: the two files that make up an edition.
PROPERTIES_DATASET = "properties"
TYPES_DATASET = "types"

EDITION_KEY = ["lang"]
RESOURCE_KEY = ["lang", "resource"]
RESOURCE_TYPE_KEY = ["lang", "resource", "type"]
EDGE_KEY = ["lang", "subject", "predicate", "object"]
STATEMENT_KEY = ["lang", "dataset", "subject", "predicate", "object"]
PREDICATE_DIRECTION_KEY = ["predicate", "outin"]
