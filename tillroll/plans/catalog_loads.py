"""Load the sales tables into a user-selected catalog so that any SQL client can query them."""

from functools import reduce
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, raise_error, zeroifnull

from tillroll.operators.summary import summarize
from tillroll.plans.extract import RAW_TRANSACTIONS
from tillroll.plans.transform import SALES_SUMMARY
from tillroll.sources.tables import TRANSACTION_COLUMNS, read_transactions
from tillroll.storage import scratch
from tillroll.storage.catalog import is_shared
from tillroll.storage.warehouse import NAMESPACES, Warehouse

_SESSION_CATALOG = "spark_catalog"
_STAGING_CATALOG_INTERFACE = (
    "org.apache.spark.sql.connector.catalog.StagingTableCatalog"
)
_SIMULATED_FAILURE_MESSAGE = "rehearsed failure of a load"
_AUDIT_SCHEMA = (
    "load_no bigint, table_name string, region string, column_names string, row_count bigint,"
    " orders bigint"
)


class TableCatalog:
    """A configured catalog (the current one by default) containing the sales table namespaces.

    Spark's built-in catalog cannot replace tables, so its data is written to a warehouse at
    ``root`` (by default under ``spark.sql.warehouse.dir``) and the table is repointed to the files.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, root: str | None = None
    ):
        self.spark = spark
        self.name = name or spark.catalog.currentCatalog()
        self._root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/tillroll"
        for namespace in NAMESPACES:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.qualified(namespace)}")

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a namespace or table."""
        return f"`{self.name.replace('`', '``')}`.{name}"

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace a table and its schema. A failed write preserves the existing table."""
        plugin = (
            self.spark._jsparkSession.sessionState().catalogManager().catalog(self.name)
        )
        if is_instance_of(
            self.spark.sparkContext._gateway, plugin, _STAGING_CATALOG_INTERFACE
        ):
            df.writeTo(self.qualified(table)).createOrReplace()
        elif self.name == _SESSION_CATALOG:
            warehouse = Warehouse(self.spark, self._root)
            warehouse.replace(table, df)
            warehouse.attach()
        else:
            # A non-atomic replace would drop the table before writing, so stage the data first.
            staging_table = self.qualified(f"{table}_{uuid4().hex}")
            df.writeTo(staging_table).create()
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")


def run_catalog_load(catalog: TableCatalog, source: DataFrame) -> None:
    """Replace the transactions table in a catalog, then rebuild the summary table from it."""
    catalog.replace(RAW_TRANSACTIONS, source.select(*TRANSACTION_COLUMNS))
    transactions = catalog.spark.table(catalog.qualified(RAW_TRANSACTIONS))
    catalog.replace(SALES_SUMMARY, summarize(transactions).drop("row_count"))


def _audit_from_new_session(catalog: TableCatalog, load_no: int) -> DataFrame:
    """Query both tables from a new session for their columns, row counts and orders per region."""
    session, audits = catalog.spark.newSession(), []
    for key, value in catalog.spark.conf.getAll.items():
        if key.startswith("spark.sql.catalog."):
            session.conf.set(key, value)
    for name, orders_col in (
        (RAW_TRANSACTIONS, "orders"),
        (SALES_SUMMARY, "total_orders"),
    ):
        df = session.sql(f"SELECT * FROM {catalog.qualified(name)}")
        group_keys = [
            lit(load_no).alias("load_no"),
            lit(name).alias("table_name"),
            "region",
        ]
        audits.append(
            df.groupBy(
                *group_keys, lit(",".join(df.columns)).alias("column_names")
            ).agg(
                count("*").alias("row_count"),
                zeroifnull(F.sum(orders_col)).alias("orders"),
            )
        )
    return scratch.materialize(reduce(DataFrame.union, audits))


def catalog_table_replace(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Run a load, a schema change and a simulated failure, and audit the tables after each."""
    target = TableCatalog(
        spark, catalog, None if is_shared(spark) else scratch.new_folder(spark)
    )
    source = read_transactions(spark, data_dir)
    audits = [spark.createDataFrame([], _AUDIT_SCHEMA)]
    run_catalog_load(target, source)
    audits.append(_audit_from_new_session(target, 1))
    target.replace(RAW_TRANSACTIONS, source.drop("id"))
    audits.append(_audit_from_new_session(target, 2))
    try:
        run_catalog_load(
            target, source.filter(isnull(raise_error(_SIMULATED_FAILURE_MESSAGE)))
        )
    except (Py4JJavaError, PySparkException) as error:
        if _SIMULATED_FAILURE_MESSAGE not in str(error):
            raise
    audits.append(_audit_from_new_session(target, 3))
    return reduce(DataFrame.union, audits)
