"""Access to input tables stored in one directory under their standard names."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from locusrank.sources import readers


class DataFolder:
    """Lazily reads each table from ``<folder>/<table>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        return [self.path(table) for table in tables]

    @cached_property
    def genes(self) -> DataFrame:
        return readers.read_gene_list(self.spark, self.path("gene_list"))

    @cached_property
    def aliases(self) -> DataFrame:
        return readers.read_aliases(self.spark, self.path("protein_aliases"))

    @cached_property
    def links(self) -> DataFrame:
        return readers.read_links(self.spark, self.path("protein_links"))

    @cached_property
    def scored(self) -> DataFrame:
        return readers.read_scored_genes(self.spark, self.path("scored_genes"))

    @cached_property
    def lists(self) -> DataFrame:
        return readers.read_interactor_lists(self.spark, self.path("interactor_lists"))

    @cached_property
    def link_revisions(self) -> DataFrame:
        return readers.read_link_revisions(self.spark, self.path("link_revisions"))

    @cached_property
    def score_revisions(self) -> DataFrame:
        return readers.read_score_revisions(self.spark, self.path("score_revisions"))
