"""Corpus tables and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import run_folder
from eventlens.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


class Workspace:
    """Intermediate tables of one run, as Parquet in the folder that ``spark.checkpoint.dir`` names.

    A stored table cuts the lineage: a lost executor costs the tasks it ran, not the passes before
    them. ``drop`` removes a table that this workspace wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._tables: list[tuple[DataFrame, str]] = []
        self._count = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table, path in self._tables:
            if table is stored:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
        self._tables = [x for x in self._tables if x[0] is not stored]


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """True for the documents that are never learned from: crc32 of the id as text is 0 modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
