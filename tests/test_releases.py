from unittest import mock

from tests.support import assert_same_rows, parse_rows, make_input_df
from typefill.operators import releases


def test_diff_links_skips_subjects_missing_from_new_dump(spark):
    old_df = make_input_df(
        spark, "graph_edges", [("en", f"s{n}", "p", "o") for n in range(300)]
    )
    new_df = make_input_df(
        spark, "graph_edges", parse_rows("s0 p o, s1 p x") + parse_rows("s2 p o", "de")
    )
    with mock.patch.object(releases, "stage", wraps=releases.stage) as stage_spy:
        changes_df = releases.diff_links(old_df, new_df)
    assert stage_spy.call_args.args[0].count() < 20
    assert_same_rows(
        changes_df,
        parse_rows("s1 p x add, s1 p o delete") + parse_rows("s2 p o add", "de"),
    )
