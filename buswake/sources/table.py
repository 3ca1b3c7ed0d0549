"""Append-only Parquet tables with a unique key."""

import secrets
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from buswake import schemas
from buswake.session import get_total_cores
from buswake.sources import files

PartitionValues = list[date] | list[int] | list[str] | None

SCHEMA_FILE = "_schema"

# Hadoop stages output files under this attempt id. With the default, always 0, a write would also commit
# files left behind by a killed write, producing duplicate rows.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, a key and at most one partition column.

    Rows are inserted by key and never updated, so inserts are idempotent and an interrupted one can
    be retried. This assumes one writer per table at a time.

    The ``partitions`` argument lists the relevant partition values. All other partitions are pruned,
    so the cost scales with the batch rather than the table's history.

    With ``gather``, rows are rebalanced before writing to produce well-sized files, and large partitions
    are split across tasks. Disable it if the input is already well distributed. With
    ``null_keys``, key columns are nullable.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partition: str | None = None
    gather: bool = True
    null_keys: bool = False

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)

    def create(self) -> None:
        """Create an empty table if none exists. Raise ``ValueError`` if it exists with a different schema."""
        schema_path = f"{self.path}/{SCHEMA_FILE}"
        if not files.matches(self.spark, schema_path):
            files.write_text(self.spark, schema_path, self.schema)
        elif (
            existing_schema := files.read_text(self.spark, schema_path)
        ) != self.schema:
            raise ValueError(
                f"{self.path} holds ({existing_schema}), not ({self.schema})"
            )

    def has_files(self, partitions: PartitionValues = None) -> bool:
        """Return whether any files have been written to the table, or to the given partitions."""
        return partitions != [] and files.matches(self.spark, self._pattern(partitions))

    def partitions_of(self, df: DataFrame) -> PartitionValues:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def stored_partitions(self) -> list[str]:
        """Return the values of the existing partition folders as strings."""
        return [
            name.partition("=")[2]
            for name in files.list_names(self.spark, self._pattern(None))
        ]

    def read(self, partitions: PartitionValues = None) -> DataFrame:
        """Return the currently stored rows, or an empty DataFrame if the table does not exist."""
        if not self.has_files(partitions):
            types = schemas.parse_column_types(self.schema).items()
            return (
                self.spark.range(1)
                .selectExpr(
                    *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types]
                )
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        if partitions is None:
            return reader.parquet(self.path).select(self.columns)
        partition_paths = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self._pattern(partitions))
        ]
        return reader.parquet(*partition_paths).select(self.columns)

    def absent(
        self, df: DataFrame, partitions: PartitionValues = None, within: str = "true"
    ) -> DataFrame:
        """Return rows whose key is not in the table. All keys in ``df`` must satisfy the SQL predicate ``within``."""
        if not self.has_files(partitions):
            return df
        stored_keys = (
            self.read(partitions)
            .where(within)
            .selectExpr(*[f"{name} AS stored_{name}" for name in self.key])
        )
        join_condition = " AND ".join(
            f"{name} {'<=>' if self.null_keys else '='} stored_{name}"
            for name in self.key
        )
        return df.join(stored_keys, expr(join_condition), "left_anti")

    def append(self, df: DataFrame, partitions: PartitionValues = None) -> int:
        """Append rows whose keys are known to be new and return the row count.

        Files are sorted by key so that Parquet statistics allow data skipping without an index.
        """
        cast_exprs = [
            f"CAST({name} AS {dtype})"
            for name, dtype in schemas.parse_column_types(self.schema).items()
        ]
        partition_cols = [self.partition] if self.partition else []
        observation = Observation()
        (
            self._gathered(df.selectExpr(*cast_exprs), partitions)
            .observe(observation, expr("count(*) AS rows"))
            .sortWithinPartitions(*dict.fromkeys([*partition_cols, *self.key]))
            .write.partitionBy(*partition_cols)
            .option(_ATTEMPT_ID_KEY, secrets.randbits(31))
            .mode("append")
            .parquet(self.path)
        )
        return observation.get["rows"]

    def insert_new(
        self, df: DataFrame, partitions: PartitionValues = None, within: str = "true"
    ) -> int:
        """Insert rows whose key is not in the table and return their count. ``df`` must have one row per key."""
        return self.append(self.absent(df, partitions, within), partitions)

    def _gathered(self, df: DataFrame, partitions: PartitionValues) -> DataFrame:
        """Rebalance rows. AQE coalesces small partitions and splits large ones; salting keeps all cores in use."""
        if not self.gather:
            return df
        if self.partition is None:
            return df.hint("rebalance")
        num_salts = (
            max(1, get_total_cores(self.spark) // len(partitions)) if partitions else 1
        )
        salted = df.withColumn("salt", expr(f"pmod(hash({self.key[0]}), {num_salts})"))
        return salted.hint("rebalance", self.partition, "salt").drop("salt")

    def _pattern(self, partitions: PartitionValues) -> str:
        if self.partition is None:
            return f"{self.path}/*.parquet"
        values = "*" if partitions is None else ",".join(map(str, partitions))
        return f"{self.path}/{self.partition}=" + (
            f"{{{values}}}" if "," in values else values
        )
