"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns it has.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``toxic`` (0 or 1)
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
