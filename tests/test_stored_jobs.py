"""Test reruns, refits and failure recovery of stateful batch jobs."""

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    parse_rows,
    rows,
    stop_at,
    make_input_df,
    read_text_lines,
    write_tables,
)
from typefill import IncompleteStatistics, StatisticsStore
from typefill.plans import propagation, publication, stored_scoring
from typefill.queries import inference
from typefill.sources import exports, statistics_store
from typefill.sources.batch_table import BatchTable
from typefill.vocabulary import RDF_TYPE

EDGES = "a p x, b p x, c p x, d p x"
TYPES = "a T, b T, c T"
SCORED_PAIRS_SCHEMA = "lang string, resource string, type string, score double"


def graph(spark, edges=EDGES, types=TYPES, langs=("en", "de")):
    return (
        make_input_df(
            spark,
            "graph_edges",
            [row for lang in langs for row in parse_rows(edges, lang)],
        ),
        make_input_df(
            spark,
            "type_assertions",
            [row for lang in langs for row in parse_rows(types, lang)],
        ),
    )


@pytest.fixture
def store(spark, tmp_path):
    stats_store = StatisticsStore(spark, f"{tmp_path}/store")
    stored_scoring.fit_statistics(*graph(spark), stats_store)
    return stats_store


def test_refit_overwrites_only_selected_edition(spark, store, tmp_path):
    german_files = {
        file for file in list_data_files(tmp_path) if file.parent.name == "lang=de"
    }
    stored_scoring.fit_statistics(*graph(spark, "a p b", "a U, b U"), store, ["en"])

    statistics = store.load()
    assert_same_rows(statistics.type_priors, [("en", "U", 2, 1.0), ("de", "T", 3, 0.6)])
    assert_same_rows(
        statistics.untyped_resources.drop("resource_md5"), parse_rows("d, x", "de")
    )
    assert german_files <= list_data_files(tmp_path)


def test_full_refit_drops_edition_missing_from_input(spark, store):
    stored_scoring.fit_statistics(*graph(spark, langs=["de"]), store)
    assert {row[0] for row in rows(stored_scoring.build_manifest(store.load()))} == {
        "de"
    }


def test_interrupted_fit_is_detected_as_incomplete(spark, store, tmp_path):
    original_manifest = rows(stored_scoring.build_manifest(store.load()))
    with stop_at(
        statistics_store, "write_editions", lambda _, path, *args: "weights" in path
    ):
        stored_scoring.fit_statistics(*graph(spark), store, ["en"])

    with pytest.raises(IncompleteStatistics, match="for en"):
        stored_scoring.score_all_resources(store, str(tmp_path))
    assert store.load(["de"]).type_priors.count() == 1

    stored_scoring.fit_statistics(*graph(spark), store, ["en"])
    assert_same_rows(stored_scoring.build_manifest(store.load()), original_manifest)


def test_loading_unfitted_edition_raises(store):
    with pytest.raises(IncompleteStatistics, match="for fr"):
        store.load(["en", "fr"])


def test_export_resumes_with_pending_editions(spark, store, tmp_path):
    output_dir = tmp_path / "export"
    with stop_at(exports, "write_ntriples", lambda pairs, path, langs: langs == ["en"]):
        stored_scoring.export_editions(store, str(output_dir), at_once=1)
    german_files = {
        file for file in list_data_files(output_dir) if file.parent.name == "lang=de"
    }
    assert german_files

    assert stored_scoring.export_editions(store, str(output_dir)) == ["en"]
    assert stored_scoring.export_editions(store, str(output_dir)) == []
    assert read_text_lines(output_dir / "ntriples") == [f"<d> <{RDF_TYPE}> <T> ."] * 2

    stored_scoring.fit_statistics(*graph(spark, types="a T"), store, ["en"])
    assert stored_scoring.export_editions(store, str(output_dir)) == ["en"]
    assert read_text_lines(output_dir / "ntriples/lang=en") == []
    assert german_files <= list_data_files(output_dir)
    assert stored_scoring.export_editions(
        store, str(output_dir), ["de"], force=True
    ) == ["de"]


def test_export_query_resumes_without_rewriting_completed_editions(spark, tmp_path):
    langs = [f"x{letter}" for letter in "abcdefghij"]

    def run_export(run_name, last_edition_types=TYPES):
        data_dir = write_tables(
            tmp_path / run_name,
            graph_edges=[row for lang in langs for row in parse_rows(EDGES, lang)],
            type_assertions=[
                row for lang in langs[:-1] for row in parse_rows(TYPES, lang)
            ]
            + parse_rows(last_edition_types, langs[-1]),
            language_editions=[(lang, "r:") for lang in langs],
        )
        return inference.export_all_editions(spark, data_dir, f"{tmp_path}/output")

    def get_output_files(editions):
        return {
            f
            for f in list_data_files(tmp_path / "output")
            if f.parent.name[5:] in editions
        }

    with stop_at(
        exports,
        "write_ntriples",
        lambda pairs, path, batch_langs: langs[-1] in batch_langs,
    ):
        run_export("first")
    completed_files = get_output_files(langs[:8])
    assert len(read_text_lines(tmp_path / "output/ntriples")) == 8

    assert (
        run_export("again").count() == 10
        and get_output_files(langs[:8]) == completed_files
    )
    completed_files = get_output_files(langs[:-1])
    assert (
        run_export("changed", "a T").count() == 9
        and get_output_files(langs[:-1]) == completed_files
    )


def test_score_release_does_not_modify_store(spark, store, tmp_path):
    original_files = list_data_files(tmp_path)
    edges_df, assertions_df = graph(
        spark, "n p x, m p x, n unknown y", "m U", ["en", "fr"]
    )
    model = stored_scoring.load_model(store.load())
    assert rows(stored_scoring.score_release(model, edges_df, assertions_df)) == [
        ("en", "n", "T", 0.75)
    ]
    assert list_data_files(tmp_path) == original_files


def test_merge_inserts_updates_and_deletes_only_changed_rows(spark, tmp_path):
    assertions_df = make_input_df(spark, "type_assertions", parse_rows("a T, a T"))

    def merge_scores(**scores):
        inferred = [("en", resource, "T", score) for resource, score in scores.items()]
        pairs_df = spark.createDataFrame(inferred, SCORED_PAIRS_SCHEMA)
        return publication.merge_types(assertions_df, pairs_df, str(tmp_path)).drop(
            "lang", "type"
        )

    merge_scores(kept=0.7, changed=0.8, stale=0.9)
    with stop_at(BatchTable, "_write"):
        merge_scores(never=1.0)
    expected = [
        ("a", "asserted", None),
        ("kept", "inferred", 0.7),
        ("changed", "inferred", 0.85),
        ("new", "inferred", 1.0),
    ]
    for batch_id, changed_resources in ((1, {"changed", "stale", "new"}), (2, set())):
        assert_same_rows(merge_scores(kept=0.7, changed=0.85, new=1.0), expected)
        diff_df = spark.read.parquet(f"{tmp_path}/published_types/batch={batch_id}")
        assert {row.resource for row in diff_df.collect()} == changed_resources


def test_propagation_resumes_after_last_completed_pass(spark, tmp_path):
    # Three of the four subjects of q have type T only after d's type has been inferred.
    chained_graph = graph(spark, f"{EDGES}, a q y, b q y, d q y, e q y", langs=["en"])
    with stop_at(propagation, "_with_accepted"):
        propagation.propagate_types(*chained_graph, str(tmp_path))
    first_pass_files = list_data_files(tmp_path)

    result_df = propagation.propagate_types(*chained_graph, str(tmp_path))
    assert_same_rows(
        result_df, [("en", "d", "T", 251 / 340, 1), ("en", "e", "T", 0.75, 2)]
    )
    assert first_pass_files and first_pass_files < list_data_files(tmp_path)

    new_input_result_df = propagation.propagate_types(
        *graph(spark, types="a T"), str(tmp_path)
    )
    assert rows(new_input_result_df) == []
