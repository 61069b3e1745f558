"""Anomaly scores for sales, each with a reason that an auditor can check.

Each aspect of a sale is a value conditioned on a context, such as the discount given the customer's
segment. The model is the frequency of each value in each context, smoothed towards a parent context
where sales are sparse. An aspect's surprisal is the log ratio of the context's highest frequency to
that of the observed value. A sale's score is the sum of its surprisals, or 0 for a fully typical
sale. Missing values contribute 0; the quality report covers those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import select_labels
from salesmart.operators.joins import lookup_join_all
from salesmart.schema import CUSTOMERS, PRODUCTS, SELLERS
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import materialize, allocate_scratch_folder
from salesmart.sources.tables import StarSchema, read_star_schema

_CONTEXT_COLUMNS = {
    CUSTOMERS: ["customer_segment", "customer_region"],
    PRODUCTS: ["category", "list_price"],
    SELLERS: ["seller_region"],
}

_QUANTITY_BIN_SQL = "int(signum(quantity)) * floor(log2(abs(double(quantity)) + 1))"
# Non-positive prices share a bin far below the others. The bin is null without a list price.
_LIST_PRICE_RATIO_SQL = (
    "if(unit_price <= 0, 0, double(unit_price)) / nullif(abs(list_price), 0)"
)
_PRICE_BIN_SQL = f"int(rint(4 * log2(1e-6 + {_LIST_PRICE_RATIO_SQL})))"
_DISCOUNT_BIN_SQL = "ceil(rint(double(discount) * 100) / 5)"

# SQL expressions for each aspect: (parent context, context, binned value).
ASPECTS = {
    "quantity": ("'all'", "customer_segment", _QUANTITY_BIN_SQL),
    "price": ("'all'", "category", _PRICE_BIN_SQL),
    "discount": ("'all'", "customer_segment", _DISCOUNT_BIN_SQL),
    "customer": ("'all'", "seller_region", "customer_region"),
    "seller": ("customer_segment", "seller_id", _DISCOUNT_BIN_SQL),
}

# Smoothing weight of the parent context, as a pseudo-count of sales.
_PRIOR_STRENGTH = 20


def sale_anomaly_scores(star: StarSchema) -> DataFrame:
    """Return each sale's ``anomaly_score``, ``main_reason`` and per-aspect surprisal."""
    surprisal_cols = {name: f"{name}_surprise" for name in ASPECTS}
    with allocate_scratch_folder(
        star.sales.sparkSession, "anomalies"
    ) as scratch_folder:
        features_df = materialize(_extract_features(star), scratch_folder)
        surprisal_df = materialize(
            _fit_surprisal(features_df, scratch_folder), scratch_folder
        )
        cols_by_key = {
            f"{name}_cell": column for name, column in surprisal_cols.items()
        }
        lookups = {
            key: surprisal_df.toDF(key, column) for key, column in cols_by_key.items()
        }
        scored_df = lookup_join_all(features_df, lookups).select(
            "sale_id", *surprisal_cols.values()
        )
        scored_df = materialize(scored_df.fillna(0.0, list(surprisal_cols.values())))
    max_surprisal = F.greatest(*surprisal_cols.values())
    reasons = (
        F.when(F.col(column) == max_surprisal, name)
        for name, column in surprisal_cols.items()
    )
    return scored_df.select(
        "sale_id",
        sum(map(F.col, surprisal_cols.values())).alias("anomaly_score"),
        F.when(max_surprisal > 0, F.coalesce(*reasons)).alias("main_reason"),
        *surprisal_cols.values(),
    )


def _extract_features(star: StarSchema) -> DataFrame:
    """Hash the contexts, bin and cell (context and bin combined) of each sale and aspect.

    The cell is null if the aspect's value or its own context is null.
    """
    dimensions = {
        spec.key: select_labels(star[spec], spec.key, *columns)
        for spec, columns in _CONTEXT_COLUMNS.items()
    }
    hash_exprs = []
    for name, (parent, context, value) in ASPECTS.items():
        hash_exprs.append(f"""struct(xxhash64('{name}', {parent}) AS wider,
                       xxhash64('{name}', {parent}, {context}) AS context,
                       xxhash64(string({value})) AS bin) AS {name}_seen""")
        not_null_sql = f"{context} IS NOT NULL AND {value} IS NOT NULL"
        hash_exprs.append(
            f"if({not_null_sql}, xxhash64({name}_seen), NULL) AS {name}_cell"
        )
    return lookup_join_all(star.sales, dimensions).selectExpr("sale_id", *hash_exprs)


def _fit_surprisal(features_df: DataFrame, scratch_folder: ManagedFolder) -> DataFrame:
    """Compute the surprisal (``surprise``) of every observed ``cell``."""
    cells = (F.expr(f"struct({name}_cell AS cell, {name}_seen.*)") for name in ASPECTS)
    observed_df = features_df.select(F.inline(F.array(*cells))).filter(
        "cell IS NOT NULL"
    )
    counts_df = materialize(
        observed_df.groupBy(*observed_df.columns).count(), scratch_folder
    )
    parent_counts_df = counts_df.groupBy("wider", "bin").agg(
        F.sum("count").alias("in_wider")
    )
    parent_stats_df = parent_counts_df.groupBy("wider").agg(
        (_PRIOR_STRENGTH / F.sum("in_wider")).alias("scale"),
        F.max("in_wider").alias("most"),
    )
    smoothed_df = counts_df.join(
        parent_counts_df.join(parent_stats_df, "wider"), ["wider", "bin"]
    ).selectExpr(
        "context",
        "cell",
        "count + scale * in_wider AS frequency",
        "scale * most AS borrowed_peak",
    )
    peaks_df = smoothed_df.groupBy("context").agg(
        F.expr("max(greatest(frequency, borrowed_peak)) peak")
    )
    return smoothed_df.join(peaks_df, "context").selectExpr(
        "cell", "ln(peak / frequency) AS surprise"
    )


def query_sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale for anomalies across quantity, price, discount, customer and seller."""
    return sale_anomaly_scores(read_star_schema(spark, data_dir))
