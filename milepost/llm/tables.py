"""Input tables for the corpus jobs, each stored as a Parquet file or folder named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.layout import spread

LABEL_FOLDS = 5


def held_out(num_folds: int) -> Column:
    """Return a predicate for the holdout fold, one of `num_folds`. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


class CorpusTables:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def documents(self) -> DataFrame:
        """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return spread(self._read("documents"), "doc_id")

    def training_labels(self) -> DataFrame:
        """Read the `quality` and `toxic` labels by `doc_id`, excluding the fold held out for classifier evaluation."""
        return self._read("labels").filter(~held_out(LABEL_FOLDS))

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._location}/{name}.parquet")
