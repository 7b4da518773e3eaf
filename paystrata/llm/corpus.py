"""Readers for a directory of corpus tables, each stored as a Parquet dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.session import configure, get_unset_settings

# Spark's default batch sizes assume short rows. These settings apply only if not already set on the session.
TEXT_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables under `folder`. Any extra columns are preserved."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        configure_for_text(self.spark)

    def documents(self) -> DataFrame:
        """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels of rated documents: `doc_id` and the 0/1 columns `quality` and `toxic`."""
        return self._read("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: `vec_id` and `embedding`."""
        return self._read("embeddings")

    def conversations(self) -> DataFrame:
        """Read the conversations table, one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def configure_for_text(spark: SparkSession) -> None:
    """Apply the library's Spark settings, plus batch sizes tuned for long texts."""
    for name, value in get_unset_settings(configure(spark), TEXT_SETTINGS).items():
        spark.conf.set(name, value)
