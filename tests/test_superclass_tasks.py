from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_input_df
from typefill.operators.ontology import with_superclasses


def test_partition_size_stays_bounded_for_deep_hierarchy(spark):
    axioms = [(f"T{k}", "subclass_of", f"T{k + 1}") for k in range(7)]
    assertions_df = make_input_df(
        spark, "type_assertions", [("en", f"s{n}", "T0") for n in range(300)]
    )
    expanded_df = with_superclasses(
        assertions_df, make_input_df(spark, "ontology_axioms", axioms), 80
    )
    row_counts = [
        row["count"]
        for row in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(row_counts) <= 200
    assert_same_rows(
        expanded_df, [("en", f"s{n}", f"T{k}", k) for n in range(300) for k in range(8)]
    )
