"""End-to-end tests for the file conversion jobs."""

import bz2

import pytest

import typefill
from tests.support import (
    assert_same_rows,
    list_data_files,
    rows,
    stop_at,
    read_text_lines,
    write_tables,
)
from typefill.cli import main
from typefill.plans import conversion
from typefill.queries import conversion as queries
from typefill.sources import statistics_store
from typefill.sources.line_files import ReleaseFiles
from typefill.sources.tables import read_graph
from typefill.vocabulary import RDF_TYPE

BOM = "\N{BYTE ORDER MARK}"
PROPERTY_DUMP = r"""# made up for the test
<r:A> <o:p> <r:X> .
<r:B> <o:p> <r:X> .
<r:C> <o:p> <r:X> .
<r:O'Caf\u00E9,\u0020Bar> <o:p> <r:X> .
<r:A> <o:name> "A"@en .
"""
TYPE_DUMP = "".join(f"<r:{name}> <{RDF_TYPE}> <o:T> .\n" for name in "ABC")
EXPECTED_INFERRED_LINES = [rf"<r:O'Café,\u0020Bar> <{RDF_TYPE}> <o:T> ."]


@pytest.fixture
def dumps(tmp_path):
    """Write dumps for two editions in their download format: compressed properties, plain-text types."""
    for lang in ("en", "de"):
        (tmp_path / f"properties_{lang}.nt.bz2").write_bytes(
            bz2.compress(PROPERTY_DUMP.encode())
        )
        (tmp_path / f"types_{lang}.nt").write_text(TYPE_DUMP)
    return ReleaseFiles(
        f"{tmp_path}/properties_{{lang}}.nt.bz2", f"{tmp_path}/types_{{lang}}.nt"
    )


def run_cli(command, files=None, **options):
    if files:
        options |= files.by_dataset()
    main([*command.split(), *[f"--{name}={value}" for name, value in options.items()]])


def test_csv_files_are_headerless_and_single_quoted(spark, dumps, tmp_path):
    conversion.convert_dumps(spark, dumps, f"{tmp_path}/csv", ["en"])
    assert read_text_lines(tmp_path / "csv/dataset=properties/lang=en") == [
        "'r:A','o:p','r:X'",
        "'r:B','o:p','r:X'",
        "'r:C','o:p','r:X'",
        r"'r:O\'Café, Bar','o:p','r:X'",
    ]
    assert read_text_lines(tmp_path / "csv/dataset=types")[0] == "'r:A','o:T'"


def test_strict_conversion_keeps_escapes_and_drops_objects_outside_namespace(
    spark, dumps, tmp_path
):
    run_cli(
        "convert-in-namespace --langs en", dumps, prefix="r:", output=tmp_path / "own"
    )
    run_cli(
        "convert-in-namespace --langs en",
        dumps,
        prefix="{lang}:",
        output=tmp_path / "foreign",
    )
    assert r"'r:O\'Caf\\u00E9,\\u0020Bar','o:p','r:X'" in read_text_lines(
        tmp_path / "own"
    )
    assert read_text_lines(tmp_path / "foreign") == [
        f"'r:{name}','o:T'" for name in "ABC"
    ]


def test_rerun_overwrites_only_selected_editions_even_when_empty(
    spark, dumps, tmp_path
):
    output = tmp_path / "csv"
    conversion.convert_dumps(spark, dumps, str(output), ["en", "de"])
    german_files = list_data_files(output / "dataset=types/lang=de")
    (tmp_path / "types_en.nt").write_text("# all withdrawn\n")

    assert conversion.convert_dumps(spark, dumps, str(output), ["en"]).count() == 4
    assert read_text_lines(output / "dataset=types/lang=en") == []
    assert list_data_files(output / "dataset=types/lang=de") == german_files


def test_preserves_unrelated_files_in_output_dir(spark, dumps, tmp_path):
    run_cli("complete-from-dumps --langs en", dumps, output=tmp_path)
    assert (tmp_path / "types_en.nt").read_text() == TYPE_DUMP


def test_conversion_rejects_overwriting_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace the dumps"):
        conversion.convert_dumps(
            spark, ReleaseFiles.under(str(tmp_path)), tmp_path.as_uri()
        )


@pytest.mark.parametrize("langs", [None, ["../en"]])
def test_lang_placeholder_requires_valid_language_codes(spark, dumps, langs):
    with pytest.raises(ValueError, match="language"):
        conversion.prepare_dumps(spark, dumps, langs)


def test_quarantines_malformed_csv_lines(spark, tmp_path):
    (tmp_path / "properties_en.csv").write_text(
        "'a','p','b'\n'a','p'\n\n'a','p','cut\n"
    )
    (tmp_path / "types_en.csv").write_text("a,T\n,T\n")
    files = ReleaseFiles(
        f"{tmp_path}/properties_{{lang}}.csv", f"{tmp_path}/types_{{lang}}.csv"
    )
    run_cli("load-csv --langs en", files, output=tmp_path / "tables")

    edges, assertions = read_graph(spark, f"{tmp_path}/tables")
    assert rows(edges) == [("en", "a", "p", "b")]
    assert rows(assertions) == [("en", "a", "T")]
    rejected_df = spark.read.parquet(f"{tmp_path}/tables/rejected_lines").select(
        "value"
    )
    assert_same_rows(rejected_df, [["'a','p'"], [""], ["'a','p','cut"], [",T"]])


def test_line_breaks_in_iris_round_trip_through_csv(spark, dumps, tmp_path):
    (tmp_path / "types_en.nt").write_text(r"<a\u000Ab\u000D\n> <is> <T> .")
    conversion.convert_dumps(spark, dumps, f"{tmp_path}/csv", ["en"])
    files = ReleaseFiles.under(f"{tmp_path}/csv")
    _, assertions = conversion.load_csv(spark, files, f"{tmp_path}/tables")
    assert rows(assertions) == [("en", "a\nb\r\\n", "T")]


@pytest.mark.parametrize("step", [1, -1])
def test_preserves_bom_in_line_regardless_of_row_order(spark, tmp_path, step):
    def make_line_rows(*values):
        return [("en", "types", value) for value in values][::step]

    data_dir = write_tables(
        tmp_path,
        csv_lines=make_line_rows(f"{BOM}a,T", f"{BOM}{BOM}b,T", "c,T"),
        dump_lines=make_line_rows(f"{BOM}<a> <is> <T> .", "<c> <is> <T> ."),
    )
    loaded_df = queries.load_csv_tables(spark, data_dir).select("subject")
    assert_same_rows(loaded_df, [[f"{BOM}a"], [f"{BOM}{BOM}b"], ["c"]])
    assert rows(queries.convert_dumps_to_csv(spark, data_dir).select("subject")) == [
        ("c",)
    ]


def test_strips_bom_at_start_of_file(spark, dumps, tmp_path):
    (tmp_path / "types_en.nt").write_text(f"{BOM}<a> <is> <T> .", "utf-8")
    assert rows(conversion.prepare_dumps(spark, dumps, ["en"])[1]) == [("en", "a", "T")]


def test_quarantines_malformed_dump_lines(spark, tables, tmp_path):
    run_cli("query dump_line_audit", tables=tables, output=tmp_path)
    audit_df = spark.read.parquet(f"{tmp_path}/dump_line_audit").filter(
        "kind = 'malformed'"
    )
    malformed_counts = (
        spark.read.parquet(f"{tmp_path}/malformed_lines")
        .groupBy("lang", "dataset")
        .count()
    )
    assert_same_rows(malformed_counts, audit_df.select("lang", "dataset", "n_lines"))


def test_all_pipelines_from_dumps_produce_same_statements(spark, dumps, tmp_path):
    run_cli("complete-from-dumps --langs en de", dumps, output=tmp_path / "direct")
    run_cli("convert --langs en de", dumps, output=tmp_path / "csv")
    run_cli(
        "complete-from-csv",
        ReleaseFiles.under(f"{tmp_path}/csv"),
        output=tmp_path / "staged",
    )
    run_cli(
        "complete", tables=tmp_path / "staged/tables", output=tmp_path / "from_tables"
    )
    run_cli(
        "export", store=tmp_path / "staged/statistics", output=tmp_path / "from_store"
    )

    for pipeline in ("direct", "staged", "from_tables", "from_store"):
        for lang in ("en", "de"):
            assert (
                read_text_lines(tmp_path / pipeline / f"ntriples/lang={lang}")
                == EXPECTED_INFERRED_LINES
            )

    run_cli(
        "complete",
        tables=tmp_path / "staged/tables",
        output=tmp_path / "direct",
        threshold=0.8,
    )
    assert read_text_lines(tmp_path / "direct/ntriples") == []


def test_interrupted_csv_job_recovers_on_rerun(spark, dumps, tmp_path):
    conversion.convert_dumps(spark, dumps, f"{tmp_path}/csv", ["en"])
    files = ReleaseFiles.under(f"{tmp_path}/csv")
    output = tmp_path / "result"
    with stop_at(
        statistics_store, "write_editions", lambda _, path, *args: "priors" in path
    ):
        typefill.complete_from_csv(spark, files, str(output))
    assert not (output / "ntriples").exists()

    typefill.complete_from_csv(spark, files, str(output))
    assert read_text_lines(output / "ntriples") == EXPECTED_INFERRED_LINES
    assert read_graph(spark, f"{output}/tables")[0].count() == 4


def test_graph_without_editions_is_exported_as_one_output(spark, dumps, tmp_path):
    graph = [df.drop("lang") for df in conversion.prepare_dumps(spark, dumps, ["en"])]
    accepted_df = typefill.complete_one_graph(*graph, f"{tmp_path}/result")
    assert rows(accepted_df) == [("r:O'Café, Bar", "o:T", 0.75)]
    assert read_text_lines(tmp_path / "result/ntriples") == EXPECTED_INFERRED_LINES


def test_cli_reports_missing_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="lacks the tables"):
        run_cli("score-all", store=tmp_path / "nowhere", output=tmp_path)


def test_cli_lists_queries(capsys):
    run_cli("list")
    assert "complete_types " in capsys.readouterr().out
