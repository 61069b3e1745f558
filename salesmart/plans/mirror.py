"""Mirror the star schema to a relational database for SQL-only tools."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.joins import lookup_join
from salesmart.schema import CUSTOMERS, DATES, PRODUCTS, SELLERS
from salesmart.session import is_single_process
from salesmart.sources.jdbc import Database
from salesmart.sources.tables import StarSchema, read_star_schema

log = logging.getLogger(__name__)

# JDBC URL to use for the round trip instead of the embedded database. Its star schema tables are
# overwritten.
TRIAL_DATABASE_SETTING = "spark.salesmart.trialDatabaseUrl"

_DATABASE_DROPPED_SQLSTATE = "08006"
_NAME_COLUMNS = {
    CUSTOMERS: ["customer_name"],
    PRODUCTS: ["product_name"],
    SELLERS: ["seller_name"],
    DATES: ["cal_date", "is_weekend"],
}


def mirror_star(star: StarSchema, database: Database) -> dict[str, int]:
    """Create the five database tables if missing, overwrite them and return their row counts."""
    database.create_tables()
    row_counts = database.replace_all(star)
    for table, count in row_counts.items():
        log.info("%s mirrored: %d rows", table, count)
    return row_counts


def sales_with_names(star: StarSchema) -> DataFrame:
    """Enrich sales with unmodified customer, product and seller names and date attributes."""
    sales_df = star.sales
    for spec, columns in _NAME_COLUMNS.items():
        sales_df = lookup_join(
            sales_df,
            star[spec].select(spec.key, *columns),
            spec.key,
            profile=star.sales,
        )
    return sales_df


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a database for testing the mirror.

    Unless the session configures one, this is an in-memory Derby database inside the Spark JVM. It
    opens no port, so executors in other processes cannot connect to it.
    """
    configured_url = spark.conf.get(TRIAL_DATABASE_SETTING, None)
    if configured_url:
        yield Database(spark, configured_url)
        return
    if not is_single_process(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {TRIAL_DATABASE_SETTING} to a database that executors can reach"
        )
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        # Keeps Derby from leaving a log file in the working directory.
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:trial_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports even a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


def query_jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the star schema twice, read it back and return sales with their dimension names."""
    star = read_star_schema(spark, data_dir)
    with trial_database(spark) as database:
        for _ in range(2):
            mirror_star(star, database)
        return sales_with_names(database.extract())
