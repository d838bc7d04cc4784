"""Input tables stored in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from acervo.schemas import INPUT_TABLES
from acervo.session import prepare


class Tables:
    """Reads tables from `<folder>/<name>.parquet` using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))
