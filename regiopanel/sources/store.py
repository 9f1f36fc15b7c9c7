"""The table and document store, kept in the Spark catalog.

A ``Store`` owns two catalog namespaces: one for relational tables and one
for document collections. Tables are managed parquet tables; collections are
managed JSON-lines tables whose rows carry a store-generated ``_id``. Both
live under one location, so the store can sit on shared storage. All work is
catalog SQL and DataFrame writes; no rows pass through the driver.

Semantics kept from the study's loader:

* ``write_if_absent`` creates a table unless the name exists; a later write
  under the same name changes nothing.
* ``append_documents`` appends without deduplication; each document gains an
  ``_id``. The id hashes the append's batch id and the document's key, so
  retrying the same batch never adds its documents twice, while two separate
  appends of equal content give distinct documents.
* Dropping a missing name is not an error; drops only ever touch the store's
  own namespaces, and managed tables take their files with them.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiopanel.operators.reshape import quoted
from regiopanel.sources import workspace

log = logging.getLogger(__name__)

LEFTOVERS = "LOCATION_ALREADY_EXISTS"


def _observed(observation: Observation, name: str):
    """A count observed by a finished write; None where the planner left the empty input out."""
    try:
        return observation.get.get(name)
    except Py4JJavaError:
        return None

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
TABLE = "table"
COLLECTION = "collection"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a valid table or collection name: {name!r}")
    return name.lower()


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def numbered_copies(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """``df`` with ``_ordinal``: 1..n among the rows identical to each row.

    Identical rows are interchangeable, so the rows are regenerated from a
    count per distinct row - the same set of (row, ordinal) pairs on every
    run, whatever the partitioning. The count is a partial aggregate, and a
    group of many copies is cut into chunks that a shuffle spreads over
    tasks, so no task numbers a whole hot group.
    """
    cols = [F.col(quoted(c)) for c in df.columns]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    last_chunk = F.floor((F.col("_n") - 1) / chunk).cast("bigint")
    chunks = counts.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    spread = chunks.repartition(*cols, F.col("_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk)
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias("_ordinal"))


@dataclass
class Store:
    spark: SparkSession
    name: str
    location: str | None = None
    owned: bool = False  # created by ``fresh`` in this run, so ``close`` may drop it

    @property
    def tables_db(self) -> str:
        return f"{self.name}_db"

    @property
    def docs_db(self) -> str:
        return f"{self.name}_docs"

    # -- lifecycle -------------------------------------------------------
    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "regiopanel") -> "Store":
        """A new, empty store under the shared checkpoint folder."""
        token = uuid.uuid4().hex[:12]
        location = workspace.new_dir(spark, f"store-{token}")
        return cls(spark, f"{prefix}_{token}", location, owned=True).open()

    def close(self) -> None:
        """Drop both namespaces with their tables - only for a store made by ``fresh``."""
        if not self.owned:
            raise ValueError("only a store created by Store.fresh can be dropped by close()")
        for db in (self.tables_db, self.docs_db):
            self.spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")

    def open(self) -> "Store":
        """Create the two namespaces if they do not exist yet."""
        _check_name(self.name)
        for db in (self.tables_db, self.docs_db):
            stmt = f"CREATE DATABASE IF NOT EXISTS `{db}`"
            if self.location:
                stmt += f" LOCATION {_sql_string(self.location + '/' + db + '.db')}"
            self.spark.sql(stmt)
        return self

    # -- relational tables ----------------------------------------------
    def table_ref(self, name: str) -> str:
        return f"`{self.tables_db}`.`{_check_name(name)}`"

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.tables_db}.{_check_name(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.table_ref(name))

    def write_if_absent(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Create table ``name`` from ``df`` unless it exists. Returns whether it wrote.

        ``partition_by`` lays the table out in one folder per value (e.g. per
        year), so readers filtering on it skip the other folders. The rows are
        first rebalanced on those columns: without it every task would write
        one small file per value, and with it adaptive execution cuts each
        value's rows into files of the advisory size and splits a hot value
        over several tasks. The row count is logged from an observation of
        the write itself, so counting costs no second pass over the data.
        """
        if self.has_table(name):
            log.info("table %s exists; kept as it is", name)
            return False
        obs = Observation(f"write_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
        if partition_by:
            observed = observed.hint("rebalance", *[F.col(quoted(c)) for c in partition_by])
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            self._save(writer, self.tables_db, name)
        except AnalysisException:
            if self.has_table(name):  # another writer created it first: keep theirs
                log.info("table %s appeared meanwhile; kept as it is", name)
                return False
            raise
        log.info("table %s written: %s rows", name, _observed(obs, "n_rows"))
        return True

    def _save(self, writer: DataFrameWriter, db: str, name: str) -> None:
        """Write a table; where a stopped run left files but no table, new tables get a new folder.

        The namespace moves to that folder, so the table stays managed and is dropped with its files.
        """
        ref = f"`{db}`.`{_check_name(name)}`"
        try:
            writer.saveAsTable(ref)
        except SparkRuntimeException as error:
            if error.getCondition() != LEFTOVERS:
                raise
            folder = self.spark.catalog.getDatabase(db).locationUri
            self.spark.sql(f"ALTER DATABASE `{db}` SET LOCATION {_sql_string(f'{folder}-{uuid.uuid4().hex[:12]}')}")
            writer.saveAsTable(ref)

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as table ``name`` in place of whatever it held; ``df`` must not read that table."""
        self._save(df.write.mode("overwrite"), self.tables_db, name)
        log.info("table %s replaced", name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Put ``df`` in place of the partitions that it has rows for; all others stay as they are.

        A partition is replaced as a whole when its new files are complete, so running the same
        replacement again changes nothing.
        """
        columns = [F.col(quoted(c)) for c in self.table(name).columns]
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table_ref(name)} WITH ('partitionOverwriteMode' = 'dynamic') SELECT * FROM {{rows}}",
            rows=df.select(*columns).hint("rebalance", F.col(quoted(partition_by))),
        )

    def drop_partition(self, name: str, column: str, value: int) -> None:
        """Remove one partition with its files; a missing one is not an error."""
        self.spark.sql(f"ALTER TABLE {self.table_ref(name)} DROP IF EXISTS PARTITION ({quoted(column)} = {int(value)})")

    def drop_table(self, name: str) -> None:
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": f"{self.tables_db}.{_check_name(name)}"}
        )

    # -- document collections -------------------------------------------
    def collection_ref(self, name: str) -> str:
        return f"`{self.docs_db}`.`{_check_name(name)}`"

    def has_collection(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.docs_db}.{_check_name(name)}")

    def read_collection(self, name: str, schema: StructType | str, one: bool = False) -> DataFrame:
        """All documents of a collection (or the first by ``_id``); none if it is missing."""
        if not self.has_collection(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.table(self.collection_ref(name))
        return df.orderBy("_id").limit(1) if one else df

    def append_documents(
        self,
        name: str,
        docs: DataFrame,
        batch_id: str | None = None,
        key_columns: list[str] | None = None,
        keep_key_columns: bool = False,
    ) -> str:
        """Append ``docs`` to collection ``name``, each gaining an ``_id``.

        ``batch_id`` names the append; pass the same id to retry an append, and
        documents already stored by it are not added again. ``key_columns``
        identify a document within the batch (they are not stored unless
        ``keep_key_columns``); without them the whole content plus an ordinal
        among identical documents is the key. An empty batch
        writes nothing and creates nothing. Returns the batch id.
        """
        retry = batch_id is not None
        batch_id = batch_id or uuid.uuid4().hex
        hidden = set() if (key_columns is None or keep_key_columns) else set(key_columns)
        payload_cols = [c for c in docs.columns if c != "_id" and c not in hidden]
        if key_columns is None:
            keyed = numbered_copies(docs.select(*payload_cols))
            key = F.to_json(F.struct(*payload_cols, "_ordinal"))
        else:
            keyed = docs
            key = F.to_json(F.struct(*key_columns))
        doc_id = F.substring(F.sha2(F.concat(F.lit(batch_id + "|"), key), 256), 1, 24)
        new_docs = keyed.select(doc_id.alias("_id"), *payload_cols)
        if retry and self.has_collection(name):
            stored = self.spark.table(self.collection_ref(name)).select("_id")
            new_docs = new_docs.join(stored, "_id", "left_anti")
        elif not self.has_collection(name) and new_docs.isEmpty():
            log.info("collection %s: empty batch %s, nothing written", name, batch_id)
            return batch_id
        obs = Observation(f"append_{name}")
        observed = new_docs.observe(obs, F.count(F.lit(1)).alias("n_docs"))
        self._save(observed.write.mode("append").format("json"), self.docs_db, name)
        log.info("collection %s: batch %s appended %s documents", name, batch_id, _observed(obs, "n_docs"))
        return batch_id

    def load_documents(self, name: str, docs: DataFrame) -> None:
        """Append documents that already carry their ``_id`` (a restore or a copy)."""
        if self.has_collection(name):
            stored = self.spark.table(self.collection_ref(name)).select("_id")
            docs = docs.join(stored, "_id", "left_anti")
        elif docs.isEmpty():
            return
        self._save(docs.write.mode("append").format("json"), self.docs_db, name)

    def drop_collection(self, name: str) -> None:
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": f"{self.docs_db}.{_check_name(name)}"}
        )

    # -- whole store ------------------------------------------------------
    def _names(self, db: str) -> list[str]:
        rows = (
            self.spark.sql(f"SHOW TABLES IN `{db}`")
            .where(~F.col("isTemporary"))
            .join(self.spark.sql(f"SHOW VIEWS IN `{db}`").select("viewName"),
                  F.col("tableName") == F.col("viewName"), "left_anti")
            .select("tableName")
            .collect()
        )
        return sorted(r.tableName for r in rows)

    def inventory(self) -> DataFrame:
        """User tables and collections (views, temporary and system objects left out)."""

        def listing(db: str, kind: str) -> DataFrame:
            tables = self.spark.sql(f"SHOW TABLES IN `{db}`").where(~F.col("isTemporary"))
            views = self.spark.sql(f"SHOW VIEWS IN `{db}`").select("viewName")
            return tables.join(views, F.col("tableName") == F.col("viewName"), "left_anti").select(
                F.lower("tableName").alias("name"), F.lit(kind).alias("kind")
            )

        return listing(self.tables_db, TABLE).unionByName(listing(self.docs_db, COLLECTION))

    def clear_tables(self) -> None:
        for name in self._names(self.tables_db):
            self.drop_table(name)

    def clear_collections(self) -> None:
        for name in self._names(self.docs_db):
            self.drop_collection(name)

    def clear(self) -> None:
        """Drop every table and every collection of this store."""
        self.clear_tables()
        self.clear_collections()
