"""Models over the warehouse data: demand forecast, customer segments, shipment delay.

All three train on Spark: the forecast from grouped aggregates, the
segments with MLlib k-means and the delay model with MLlib gradient-boosted
trees, so feature building and fitting spread over the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.functions.calendar import month_start
from gesso.functions.hashing import seeded_unit
from gesso.plans.reports import distinct_orders, orders_with_category
from gesso.session import checkpointed
from gesso.sources.tables import read_table

SEED = 42


# --------------------------------------------------------------- forecast
def monthly_category_orders(orders: DataFrame, products: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Distinct orders per (category_name, month) for resolved categories."""
    rows = orders_with_category(orders, products, categories).where(
        F.col("category_name").isNotNull())
    return (rows.groupBy("category_name", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders")))


def forecast_monthly(history: DataFrame, first_year: int, last_year: int,
                     horizon_year: int, season_weight: float = 0.5) -> DataFrame:
    """Forecast each month of ``horizon_year`` per category from the training years.

    A category's level is its mean monthly count over the training years
    (months without orders count as zero). Month-of-year effects are pooled
    over all categories, where counts are large enough to show them, and
    shrunk towards no effect by ``season_weight``; per-category seasonality
    and trends from two years of monthly counts mostly fit noise. Every step
    is a grouped aggregate over at most categories x months rows.
    """
    spark = history.sparkSession
    years = list(range(first_year, last_year + 1))
    months = spark.createDataFrame([(y, m) for y in years for m in range(1, 13)],
                                   "year int, month_of_year int")
    categories = history.select("category_name").distinct()
    observed = history.select("category_name", F.year("month").alias("year"),
                              F.month("month").alias("month_of_year"), "orders")
    # Categories x training months is small: categories times 12 per year.
    grid = (categories.crossJoin(F.broadcast(months))
            .join(observed, ["category_name", "year", "month_of_year"], "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("double")))
    level = grid.groupBy("category_name").agg(F.avg("orders").alias("level"))
    per_month = grid.groupBy("month_of_year").agg(F.sum("orders").alias("month_total"))
    index = (per_month.crossJoin(per_month.agg(F.avg("month_total").alias("mean_total")))
             .select("month_of_year",
                     (1.0 + season_weight * (F.col("month_total") / F.col("mean_total") - 1.0))
                     .alias("season")))
    return (level.crossJoin(F.broadcast(index))
            .select("category_name",
                    F.make_date(F.lit(horizon_year), F.col("month_of_year"), F.lit(1)).alias("month"),
                    F.when(F.col("season").isNull(), F.col("level"))
                    .otherwise(F.col("level") * F.col("season")).alias("forecast_orders")))


def forecast_category_demand(orders: DataFrame, products: DataFrame, categories: DataFrame,
                             first_year: int = 2022, last_year: int = 2023,
                             horizon_year: int = 2024) -> DataFrame:
    """Monthly order forecast per category for ``horizon_year``."""
    history = monthly_category_orders(orders, products, categories).where(
        F.year("month").between(first_year, last_year))
    return forecast_monthly(history, first_year, last_year, horizon_year)


def forecast_category_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 2024 monthly orders per category from the 2022-2023 orders of a source folder."""
    return forecast_category_demand(*[read_table(spark, source_dir, n) for n in
                                      ("src_orders", "src_products", "src_categories")])


# --------------------------------------------------------------- segments
def rfm_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (days before the day after the last order in the data), frequency, revenue.

    The orders are read once: what follows, a model's many passes included, works on
    the checkpointed row of each customer.
    """
    known = distinct_orders(orders).join(customers.select("customer_id"), "customer_id", "left_semi")
    per_customer = checkpointed(known.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("decimal(20,2)").alias("monetary")))
    as_of = per_customer.agg(F.date_add(F.max("last_order"), 1).alias("as_of"))
    return (per_customer.crossJoin(F.broadcast(as_of))
            .select("customer_id", F.datediff("as_of", "last_order").alias("recency_days"),
                    "frequency", "monetary"))


def customer_value_segments(orders: DataFrame, customers: DataFrame, k: int = 4,
                            seed: int = SEED) -> DataFrame:
    """k-means segments over log recency, frequency and revenue, numbered by value.

    Segment 1 has the lowest mean revenue per customer and segment k the
    highest, so the numbering is stable across retrains.
    """
    features = rfm_features(orders, customers).withColumns({
        "__r": F.log1p(F.col("recency_days").cast("double")),
        "__f": F.log1p(F.col("frequency").cast("double")),
        "__m": F.log1p(F.col("monetary").cast("double")),
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        KMeans(featuresCol="__x", predictionCol="__cluster", k=k, seed=seed, maxIter=50),
    ])
    clustered = pipeline.fit(features).transform(features)
    # One row per cluster reaches the numbering window.
    order = (clustered.groupBy("__cluster").agg(F.avg(F.col("monetary").cast("double")).alias("__v"))
             .withColumn("segment", F.dense_rank().over(
                 Window.orderBy("__v")).cast("int")))
    return (clustered.join(F.broadcast(order.select("__cluster", "segment")), "__cluster")
            .select("customer_id", "recency_days", "frequency", "monetary", "segment"))


def customer_value_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment a source folder's customers by recency, frequency and revenue."""
    return customer_value_segments(read_table(spark, source_dir, "src_orders"),
                                   read_table(spark, source_dir, "src_customers"))


# ------------------------------------------------------------ delay model
def delay_examples(orders: DataFrame, shipments: DataFrame, products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Orders with features and, when shipped, the days to their first dated shipment."""
    first_ship = (shipments.where(F.col("shipment_date").isNotNull())
                  .groupBy("order_id").agg(F.min("shipment_date").alias("first_ship")))
    rows = orders_with_category(orders, products, categories)
    # A customer's share of all orders stands in for the customer: resellers
    # and one-off buyers are handled differently, and the feature needs no
    # per-customer model.
    volume = (distinct_orders(orders).groupBy("customer_id")
              .agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("customer_volume")))
    return (rows.join(first_ship, "order_id", "left").join(volume, "customer_id", "left")
            .select("order_id", "customer_id", "order_date",
                    F.coalesce("category_name", F.lit("unknown")).alias("category_name"),
                    "total_amount",
                    F.month("order_date").cast("double").alias("order_month"),
                    F.log1p(F.col("total_amount").cast("double")).alias("log_amount"),
                    "customer_volume",
                    F.datediff("first_ship", "order_date").cast("double").alias("delay_days")))


def delay_pipeline(seed: int = SEED) -> Pipeline:
    """Category one-hot, month, amount and customer volume into boosted trees.

    Leaves need at least 200 orders and steps are small, so where the
    features carry little signal the model stays close to the mean delay
    instead of fitting noise.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="category_name", outputCol="__cat", handleInvalid="keep"),
        OneHotEncoder(inputCols=["__cat"], outputCols=["__cat_vec"]),
        VectorAssembler(inputCols=["order_month", "log_amount", "customer_volume", "__cat_vec"],
                        outputCol="__features"),
        GBTRegressor(featuresCol="__features", labelCol="delay_days",
                     predictionCol="predicted_delay_days", maxIter=20, maxDepth=3,
                     minInstancesPerNode=200, stepSize=0.05, seed=seed),
    ])


# A training example takes about 500 bytes in memory.
EXAMPLES_PER_TASK = 250_000


def deal_evenly(examples: DataFrame, rows: int, per_task: int = EXAMPLES_PER_TASK) -> DataFrame:
    """Deal examples over tasks by order id, about ``per_task`` of ``rows`` to each at most.

    Joined by customer, a large customer's orders would lie together, and training
    reads every part again for each level of each tree. Few examples stay as they are.
    """
    if rows <= per_task:
        return examples
    parts = max(examples.sparkSession.sparkContext.defaultParallelism, -(-rows // per_task))
    return examples.repartition(parts, "order_id")


def split_examples(examples: DataFrame, holdout: float = 0.2, seed: int = SEED):
    """Shipped examples split into training and held-out sets by a hash of the order id."""
    shipped = examples.where(F.col("delay_days").isNotNull())
    u = seeded_unit(seed, "order_id")
    return shipped.where(u >= holdout), shipped.where(u < holdout)


def shipment_delay_model(orders: DataFrame, shipments: DataFrame, products: DataFrame,
                         categories: DataFrame, seed: int = SEED) -> DataFrame:
    """Predicted days to shipment and expected ship date for every order still open."""
    examples = checkpointed(deal_evenly(delay_examples(orders, shipments, products, categories),
                                        orders.count()))
    training, _ = split_examples(examples, seed=seed)
    model = delay_pipeline(seed).fit(training)
    backlog = examples.where(F.col("delay_days").isNull())
    return (model.transform(backlog)
            .select("order_id", "order_date", "category_name", "total_amount",
                    "predicted_delay_days",
                    F.date_add("order_date", F.round("predicted_delay_days").cast("int"))
                    .alias("expected_ship_date")))


def shipment_delay_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the delay model on shipped orders and predict ship dates for the open backlog."""
    return shipment_delay_model(*[read_table(spark, source_dir, n) for n in
                                  ("src_orders", "src_shipments", "src_products", "src_categories")])
