"""Read the Parquet tables of a corpus from a single data directory."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns from `<data_dir>/<name>.parquet`, a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(COLUMNS[name])
