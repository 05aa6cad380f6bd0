"""Learned models: refund propensity, payment failure, and gateway cash anomalies.

Features are built with DataFrame expressions and aggregates keyed by order;
training and scoring use Spark ML pipelines (one-hot encoded categories plus
numeric columns into gradient-boosted trees for refunds and a logistic
regression for payment failures), which fit on the executors.  Training and scoring sets are split by time, so
a model never sees the period it scores.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.operators.attempts import attempt_counts
from cashbridge.operators.sessions import attempt_position
from cashbridge.sources.sinks import publish_table, storage_root

TRAIN_BEFORE = "2025-07-01"
SCORE_UNTIL = "2025-09-30"
#: Rows that one task holds in memory during training.
ROWS_PER_TASK = 250_000


def _fit(train: DataFrame, key: str, categorical: list[str], numeric: list[str], model) -> PipelineModel:
    """Encode the columns of ``train`` and fit ``model`` on them.

    Every task keeps its encoded rows for all passes of the training, so rows
    are dealt out by ``key``, at most about ``ROWS_PER_TASK`` to each.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical],
        outputCols=[f"{c}__vec" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical] + numeric,
        outputCol="features",
        handleInvalid="keep",
    )
    encoding = Pipeline(stages=[*indexers, encoder, assembler]).fit(train)
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_TASK))
    dealt = train.select(key, "label", *categorical, *numeric).repartition(tasks, key)
    return PipelineModel(stages=[encoding, model.fit(encoding.transform(dealt))])


def _stored(features: DataFrame, name: str) -> DataFrame:
    """The table of features, built once: encoding, training and scoring each read it again."""
    return publish_table(features, storage_root(features.sparkSession, "work", uuid.uuid4().hex), name)


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability")).getItem(1)


def _fill_categories(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.fillna({c: "unknown" for c in columns})


def refund_features(orders: DataFrame, payments: DataFrame, settlements: DataFrame, shipping: DataFrame) -> DataFrame:
    """One row per charged order (a kept payment with a capture time), no refund data."""
    ship = shipping.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipment_rows"),
        F.count("shipped_at").alias("ship_dates"),
        F.count("delivered_at").alias("delivery_dates"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.count_if(F.col("shipment_status") == "returned").alias("returned_shipments"),
        F.count_if(F.col("shipment_status") == "lost").alias("lost_shipments"),
    )
    tries = attempt_counts(payments)
    paid = settlements.where(F.col("processed_at").isNotNull()).select(
        "order_id", "payment_method", "gateway_fee", F.col("processed_at").alias("paid_at"),
        F.col("currency").alias("payment_currency"),
    )
    rows = (
        orders.select("order_id", "customer_id", "order_status", "currency", "order_amount", "ordered_at")
        .join(paid, "order_id")
        .join(ship, "order_id", "left")
        .join(tries, "order_id", "left")
    )
    days_to_ship = F.datediff(F.col("first_shipped_at"), F.to_date("paid_at"))
    return rows.select(
        "order_id",
        "paid_at",
        "order_status",
        "currency",
        "payment_method",
        F.log1p(F.coalesce(F.col("order_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("shipment_rows"), F.lit(0)).cast("double").alias("shipment_rows"),
        (F.coalesce(F.col("ship_dates"), F.lit(0)) > 0).cast("double").alias("has_ship_date"),
        (F.coalesce(F.col("delivery_dates"), F.lit(0)) > 0).cast("double").alias("has_delivery_date"),
        F.coalesce(days_to_ship, F.lit(-1)).cast("double").alias("days_to_ship"),
        F.coalesce(F.col("returned_shipments"), F.lit(0)).cast("double").alias("returned_shipments"),
        F.coalesce(F.col("lost_shipments"), F.lit(0)).cast("double").alias("lost_shipments"),
        F.col("customer_id").isNull().cast("double").alias("guest"),
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("double").alias("failed_attempts"),
        (F.col("currency") != F.col("payment_currency")).cast("double").alias("currency_mismatch"),
    ).fillna({"currency_mismatch": 0.0})


REFUND_CATEGORIES = ["order_status", "currency", "payment_method"]
REFUND_NUMERIC = [
    "log_amount", "shipment_rows", "has_ship_date", "has_delivery_date",
    "days_to_ship", "returned_shipments", "lost_shipments", "guest", "failed_attempts",
    "currency_mismatch",
]


def refund_propensity_model(
    orders: DataFrame, payments: DataFrame, settlements: DataFrame, shipping: DataFrame, refunds: DataFrame,
    train_before: str = TRAIN_BEFORE, score_until: str = SCORE_UNTIL,
) -> DataFrame:
    """Probability that a charged order receives a completed refund.

    Trained on orders paid before ``train_before``; scores orders paid from
    then to ``score_until`` inclusive.
    """
    features = _fill_categories(refund_features(orders, payments, settlements, shipping), REFUND_CATEGORIES)
    refunded = (
        refunds.where(F.col("refund_status") == "completed")
        .select("order_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    labelled = _stored(features.join(refunded, "order_id", "left").fillna({"label": 0.0}), "refund_features")
    day = F.to_date("paid_at")
    train = labelled.where(day < F.lit(train_before).cast("date"))
    score = labelled.where(
        (day >= F.lit(train_before).cast("date")) & (day <= F.lit(score_until).cast("date"))
    )
    # Boosted trees pick up interactions (a cancelled order with no shipment row
    # is refunded far more often than either alone suggests); the seed fixes the
    # result.
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=7)
    model = _fit(train, "order_id", REFUND_CATEGORIES, REFUND_NUMERIC, trees)
    scored = model.transform(score)
    return scored.select("order_id", _probability(scored).alias("refund_probability"))


FAILURE_CATEGORIES = ["payment_method", "currency"]
FAILURE_NUMERIC = ["log_amount", "hour", "weekday", "attempt_position", "is_retry"]


def payment_failure_features(payments: DataFrame) -> DataFrame:
    """One row per distinct payment attempt that failed or succeeded, with its retry position."""
    attempts = payments.where(F.col("payment_status").isin("failed", "succeeded")).dropDuplicates(
        ["payment_id"]
    )
    positioned = attempt_position(attempts)
    position = F.coalesce(F.col("attempt_position"), F.lit(1)).cast("double")
    return _fill_categories(
        positioned.select(
            "payment_id",
            "attempted_at",
            "payment_method",
            "currency",
            F.log1p(F.coalesce(F.col("payment_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.hour("attempted_at").cast("double").alias("hour"),
            F.dayofweek("attempted_at").cast("double").alias("weekday"),
            F.log1p(position).alias("attempt_position"),
            (position > 1).cast("double").alias("is_retry"),
            (F.col("payment_status") == "failed").cast("double").alias("label"),
        ),
        FAILURE_CATEGORIES,
    )


def payment_failure_model(payments: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Probability that a payment attempt fails; trained before ``train_before``, scored after."""
    features = _stored(payment_failure_features(payments), "payment_features")
    cut = F.lit(train_before).cast("timestamp_ntz")
    train = features.where(F.col("attempted_at") < cut)
    score = features.where(F.col("attempted_at") >= cut)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = _fit(train, "payment_id", FAILURE_CATEGORIES, FAILURE_NUMERIC, regression)
    scored = model.transform(score)
    return scored.select("payment_id", _probability(scored).alias("failure_probability"))


def gateway_cash_anomalies(settlements: DataFrame, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Days whose captured cash per currency departs from its weekly and yearly pattern.

    Daily captured cash (kept payments, by capture date) is filled to a full
    calendar per currency; payments without a currency are one of their own.
    The expected value of a day is the mean of the same weekday over the
    previous ``weeks`` weeks.  Where the year before is known, it is scaled by
    how cash moved at that time of that year, so that a yearly rush is
    expected.  A day is flagged when it lies more than ``threshold`` deviations
    away.  A deviation is never below a tenth of an average day with cash (four
    tenths where most days have none), so that a jump after a steady or empty
    stretch stands out and a usual payment does not.  Neither is it
    below half of what last year's three weeks differ by, since a rush rarely
    starts on the same day.  Windows hold one row per day of the calendar.
    """
    captured = settlements.where("processed_at IS NOT NULL").select(
        "currency", F.to_date("processed_at").alias("day"), F.col("payment_amount").alias("amount"))
    span = captured.groupBy("currency").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("currency", F.explode(F.sequence("lo", "hi")).alias("day"), F.lit(0).cast("decimal(18,2)").alias("amount"))
    daily = (captured.unionByName(calendar).groupBy("currency", "day").agg(F.sum("amount").cast("double").alias("amount")))
    by_weekday = Window.partitionBy("currency", F.dayofweek("day")).orderBy("day")
    recent = by_weekday.rowsBetween(-int(weeks), -1)
    # The same three weeks of last year, and the weeks before them.
    then, before_then = by_weekday.rowsBetween(-53, -51), by_weekday.rowsBetween(-53 - int(weeks), -54)
    season = F.when(F.count("amount").over(before_then) == int(weeks),
                    F.try_divide(F.avg("amount").over(then), F.avg("amount").over(before_then)))
    turn = F.try_divide(F.max("amount").over(then) - F.min("amount").over(then), 2 * F.avg("amount").over(before_then))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active_day = F.avg(F.when(F.col("amount") != 0, F.col("amount"))).over(so_far)
    empty_days = F.avg((F.col("amount") == 0).cast("int")).over(so_far)
    scored = daily.select(
        "currency", "day", "amount",
        F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.coalesce(season, F.lit(1.0)))).alias("season"),
        F.when(season.isNotNull(), turn).otherwise(0.0).alias("turn"),
        F.avg("amount").over(recent).alias("level"),
        F.coalesce(F.stddev_samp("amount").over(recent), F.lit(0.0)).alias("spread"),
        F.count("amount").over(recent).alias("history_weeks"),
        (active_day * (0.1 + 0.3 * empty_days)).alias("least_spread"),
    ).withColumn("expected", F.col("level") * F.col("season"))
    z = F.try_divide(F.col("amount") - F.col("expected"),
                     F.greatest(F.col("spread") * F.col("season"), F.col("turn") * F.col("level"), "least_spread"))
    return scored.select(
        "day", "currency", "amount", "expected", z.alias("z_score"),
        ((F.col("history_weeks") >= 4) & F.coalesce(F.abs(z) > threshold, F.lit(False))).alias("is_anomaly"))
