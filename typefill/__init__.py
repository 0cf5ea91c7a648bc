"""Infer missing entity types in an RDF knowledge graph with Apache Spark."""

from typefill.operators.profiles import build_profiles, frequencies_of
from typefill.operators.scoring import infer_types, score
from typefill.operators.statistics import Model
from typefill.plans.completion import (
    complete_from_csv,
    complete_from_dumps,
    complete_one_graph,
    complete_types,
)
from typefill.plans.stored_scoring import (
    export_editions,
    fit_statistics,
    score_all_resources,
)
from typefill.session import get_session
from typefill.sources.batch_table import DifferentRelease
from typefill.sources.line_files import ReleaseFiles
from typefill.sources.statistics_store import IncompleteStatistics, StatisticsStore

__all__ = [
    "DifferentRelease",
    "IncompleteStatistics",
    "Model",
    "ReleaseFiles",
    "StatisticsStore",
    "build_profiles",
    "complete_from_csv",
    "complete_from_dumps",
    "complete_one_graph",
    "complete_types",
    "export_editions",
    "fit_statistics",
    "frequencies_of",
    "get_session",
    "infer_types",
    "score",
    "score_all_resources",
]
