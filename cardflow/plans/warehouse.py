"""A folder of Parquet tables with batch partitions, written only through Spark.

Fact, reject, per-file outcome and ledger tables are partitioned by
``batch_id``.  A batch is written by overwriting its own partition folder, so a
replayed batch replaces its earlier rows (even with zero rows) and never touches
other batches.  Rows with a NULL batch_id live in Spark's default partition.
"""

from __future__ import annotations

import random
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLE_SCHEMAS
from ..session import checkpointed

BATCHED_TABLES = ("card_payments", "card_transactions", "card_installments", "statement_rejects", "file_loads", "ingest_ledger")
FACT_TABLES = ("card_payments", "card_transactions", "card_installments")


# Which batch ids loads have reserved.  A claim counts once it is settled.
BATCH_CLAIMS = "batch_claims"
BATCH_CLAIMS_SCHEMA = "load string, settled boolean, batch_id long, claim string"
NULL_BATCH = "__HIVE_DEFAULT_PARTITION__"


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str):
        return TABLE_SCHEMAS.get(name)

    def read(self, name: str) -> DataFrame:
        """The table, or an empty frame with its schema when nothing was written yet."""
        schema = self.schema(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if schema is None or not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)

    def write_batch(self, name: str, df: DataFrame, batch_id: int, add: bool = False) -> None:
        """Replace the rows of one batch (an empty frame clears the batch), or ``add`` to them."""
        cols = [c for c in df.columns if c != "batch_id"]
        df.select(*cols).write.mode("append" if add else "overwrite").parquet(f"{self.path(name)}/batch_id={int(batch_id)}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table.  ``df`` must not be read from this table
        unless its lineage was cut first (see :func:`materialize`)."""
        if name in BATCHED_TABLES:
            df = df.hint("rebalance", "batch_id")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if name in BATCHED_TABLES:
            writer = writer.partitionBy("batch_id")
        writer.parquet(self.path(name))

    def rewrite_batches(self, name: str, df: DataFrame) -> None:
        """Replace the batches that ``df`` has rows of, when all of them are written.

        Until then the old files stay, so ``df`` may be read from this table
        and a rewrite that stops part-way loses nothing.
        """
        writer = df.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        writer = df.write.mode("append")
        if name in BATCHED_TABLES:
            writer = writer.partitionBy("batch_id")
        writer.parquet(self.path(name))

    def last_batch(self) -> int | None:
        """Largest non-NULL batch_id recorded in the ledger (one scalar to the driver)."""
        row = self.read("ingest_ledger").agg(F.max("batch_id").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def _claims(self) -> DataFrame:
        try:
            return self.spark.read.schema(BATCH_CLAIMS_SCHEMA).parquet(self.path(BATCH_CLAIMS))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], BATCH_CLAIMS_SCHEMA)

    def next_batch(self) -> int:
        """The first batch id after those in the ledger and those that loads have claimed."""
        used = [self.last_batch(), self._claims().agg(F.max("batch_id")).first()[0]]
        return max((int(b) + 1 for b in used if b is not None), default=0)

    def reserve_batch(self, load: str, forever: bool = False) -> int:
        """The batch id of the load named ``load``, reserved in storage before it writes anything.

        A load that stopped part-way and runs again under its name gets the same id, and so replaces
        what it wrote.  Once the batch is in the ledger the next run gets a new one, unless
        the load keeps its batch ``forever``, as a stream's micro-batch does.

        Two loads never share an id: each stores its claim first and looks for others
        afterwards, so of two claims at least the later one sees both and gives way.
        """
        own = self._claims().where((F.col("load") == load) & F.col("settled"))
        if not forever:
            own = own.join(self.read("ingest_ledger").select("batch_id").distinct(), "batch_id", "left_anti")
        known = own.agg(F.max("batch_id")).first()[0]
        while known is None:
            batch_id = self.next_batch()
            self._claim(load, batch_id, settled=False)
            if self._claims().where((F.col("batch_id") == batch_id) & ~F.col("settled")).count() == 1:
                self._claim(load, batch_id, settled=True)
                known = batch_id
            else:
                time.sleep(random.uniform(0, 2))  # so that the two don't meet again
        return int(known)

    def _claim(self, load: str, batch_id: int, settled: bool) -> None:
        """Store a claim in a folder of its own, so that writers never share one."""
        claim = self.spark.createDataFrame([(load, settled)], "load string, settled boolean").coalesce(1)
        claim.write.parquet(f"{self.path(BATCH_CLAIMS)}/batch_id={int(batch_id)}/claim={uuid.uuid4().hex}")

    def batch_of_epoch(self, stream: str, epoch: int) -> int:
        """The batch id of a stream's micro-batch; a replay gets the same one."""
        return self.reserve_batch(f"{stream} {int(epoch)}", forever=True)

    def create_tables(self, names=BATCHED_TABLES + ("merchant_dim",)) -> None:
        """Create each table empty, with its schema, where it does not exist yet."""
        for name in names:
            try:
                self.spark.read.parquet(self.path(name))
            except AnalysisException:  # no folder, or one without a file to tell the schema
                self._add_empty_file(name)

    def _add_empty_file(self, name: str) -> None:
        empty, folder = self.spark.createDataFrame([], self.schema(name)), self.path(name)
        if name in BATCHED_TABLES:
            empty, folder = empty.drop("batch_id"), f"{folder}/batch_id={NULL_BATCH}"
        empty.write.mode("append").parquet(folder)

    def reset(self, names=BATCHED_TABLES) -> None:
        """Empty the fact, reject, outcome and ledger tables together, and forget which batch ids were taken.

        The ledger is emptied with the facts, so the next ingest loads every
        file in the folder once instead of skipping files whose rows are gone.
        """
        for name in names:
            self.replace(name, self.spark.createDataFrame([], self.schema(name)))
            self._add_empty_file(name)
        if "ingest_ledger" in names:
            self.spark.createDataFrame([], BATCH_CLAIMS_SCHEMA).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id", "claim").parquet(self.path(BATCH_CLAIMS))

    def register_tables(self, names=BATCHED_TABLES + ("merchant_dim",), database: str = "default") -> None:
        """Give the tables names in the session catalog, for Spark SQL in every session that shares it.

        Each name is a view that looks at the folder whenever it is queried, so batches loaded
        later appear under it at once.  Missing tables are created empty.
        """
        self.create_tables(names)
        for name in names:
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema(name).fields)
            self.register(name, f"SELECT {columns} FROM {self.folder_sql(name)}", database)

    def folder_sql(self, name: str) -> str:
        """The folder of a table as Spark SQL reads it."""
        return f"parquet.`{self.path(name).replace('`', '``')}`"

    def register(self, name: str, query: str, database: str = "default") -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")

    def register_temp_views(self, names=BATCHED_TABLES + ("merchant_dim",)) -> None:
        """Expose the tables to Spark SQL under their names for this session."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def import_tables(self, tables, names) -> None:
        """Copy tables (a :class:`~cardflow.sources.tables.Tables`) into the warehouse."""
        for name in names:
            df = getattr(tables, name)
            schema = self.schema(name)
            if schema is not None:
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            self.replace(name, df)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    return checkpointed(df)
