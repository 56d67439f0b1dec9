"""Reader for extracts: directories of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import Feed


class Extract:
    """Read-only access to the tables of an extract."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, including the ingestion partition columns."""
        path = f"{self.folder}/bronze_{feed.name}.parquet"
        return (
            self.spark.read.schema(feed.bronze.schema)
            .parquet(path)
            .select(*feed.raw_columns)
        )
