"""Tests for JDBC mirroring, using a database embedded in the Spark JVM."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans.mirror import mirror_star, trial_database
from salesmart.schema import SALES, SELLERS
from salesmart.sources.tables import StarSchema
from tests.examples import build_example_star


@pytest.fixture
def database(spark):
    with trial_database(spark) as embedded_db:
        yield embedded_db


def test_failed_write_leaves_tables_unchanged(spark, database):
    star = build_example_star(spark)
    mirror_star(star, database)
    failing_df = star.sales.repartition(2).withColumn(
        "quantity", F.raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        mirror_star(
            StarSchema(
                lambda spec: failing_df if spec == SALES else star[spec].limit(1)
            ),
            database,
        )
    assert (database.read(SELLERS).count(), database.read(SALES).count()) == (2, 6)
