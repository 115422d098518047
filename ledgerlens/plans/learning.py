"""Models learned from the exports with Spark ML: token classification from function selectors,
scam scoring and clustering from address behaviour, gas price forecasting and anomaly scores.

Features are built with DataFrame aggregations and checkpointed once, since fitting reads them
many times; fitting and scoring run on the executors, and models are saved under the session's
shared folder so they can score new data later.
"""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key, month_key_label, utc_day
from ledgerlens.functions.units import WEI_PER_GWEI
from ledgerlens.plans.addresses import address_activity_profile
from ledgerlens.sources.contracts import current_contracts
from ledgerlens.sources.lines import transaction_fields
from ledgerlens.sources.scams import normalise_address, parse_scam_reports, scam_addresses

TS = ("block_timestamp", "timestamp")


def selector_sets(contract_lines: DataFrame) -> DataFrame:
    """One row per contract address: its set of listed selectors and its ERC20 label (or NULL)."""
    contracts = current_contracts(contract_lines, ["function_sighashes", "is_erc20"])
    cleaned = F.filter(
        F.transform("function_sighashes", lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")), lambda s: s != ""
    )
    return contracts.select("address", F.array_sort(F.array_distinct(cleaned)).alias("selectors"), F.col("is_erc20").alias("label"))


def fit_erc20_model(selectors: DataFrame) -> PipelineModel:
    """Logistic regression on the presence of each selector, fitted on the labelled contracts of
    a :func:`selector_sets` table."""
    training = selectors.where(F.col("label").isNotNull()).withColumn("y", F.col("label").cast("double"))
    pipeline = Pipeline(
        stages=[
            # a bit per selector out of 2**20 places; every selector counts, however many there are
            HashingTF(inputCol="selectors", outputCol="features", binary=True, numFeatures=1 << 20),
            LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(training)


def score_contracts(model: PipelineModel, selectors: DataFrame) -> DataFrame:
    """``address``, token probability ``score`` and ``predicted`` (score at least 0.5)."""
    score = vector_to_array("probability")[1]
    return model.transform(selectors).select("address", score.alias("score"), (score >= 0.5).alias("predicted"))


def erc20_contract_classifier(contract_lines: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability that each contract is an ERC20 token, learned from the labelled contracts.

    Features are the presence of each listed selector; the model is a logistic regression.  The
    fitted pipeline is saved to ``model_path`` (a new folder) when given; ``PipelineModel.load`` and
    :func:`score_contracts` score new contracts with it.
    """
    data = selector_sets(contract_lines).checkpoint(eager=True)
    model = fit_erc20_model(data)
    if model_path:
        model.write().save(model_path)
    return score_contracts(model, data)


def _signed_log(value: Column) -> Column:
    """log1p of the size with the sign kept: malformed lines can make totals negative."""
    return F.signum(value) * F.log1p(F.abs(value))


def address_features(tx_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Behaviour features per address: log counts and values in each direction, activity span,
    mean gas supplied and share of sent lines going to contracts."""
    profile = address_activity_profile(tx_lines, contract_lines)
    sent = (
        transaction_fields(tx_lines, ["from_address", "to_address", "gas"])
        .where(F.col("from_address").isNotNull())
        .groupBy(F.col("from_address").alias("address"))
        .agg(F.avg("gas").alias("mean_gas"), F.countDistinct("to_address").alias("counterparties"))
    )
    joined = profile.join(sent, "address", "left")
    return joined.select(
        "address",
        F.log1p("sent_count").alias("log_sent"),
        F.log1p("received_count").alias("log_received"),
        _signed_log(F.col("sent_wei").cast("double") / 1e18).alias("log_sent_ether"),
        _signed_log(F.col("received_wei").cast("double") / 1e18).alias("log_received_ether"),
        F.log1p(((F.col("last_seen") - F.col("first_seen")) / 86400.0)).alias("log_active_days"),
        F.log1p(F.coalesce("mean_gas", F.lit(0.0))).alias("log_mean_gas"),
        F.log1p(F.coalesce("counterparties", F.lit(0)).cast("double")).alias("log_counterparties"),
        F.col("is_contract").cast("double").alias("contract"),
    )


FEATURES = [
    "log_sent", "log_received", "log_sent_ether", "log_received_ether", "log_active_days",
    "log_mean_gas", "log_counterparties", "contract",
]


def scam_address_classifier(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """Scam likelihood of every address from its transaction behaviour.

    Listed scam addresses (trimmed, lower-cased) are the positives and all other addresses the
    negatives, weighted so both classes count equally; ``listed`` tells which addresses were known.
    """
    # no contract list is read: the feature that tells contracts apart is left out
    features = address_features(tx_lines, tx_lines.where(F.lit(False))).withColumn("key", normalise_address(F.col("address")))
    listed = scam_addresses(parse_scam_reports(scam_json)).select(F.col("address").alias("key")).distinct()
    labelled = features.join(F.broadcast(listed.withColumn("listed", F.lit(1.0))), "key", "left").withColumn(
        "y", F.coalesce("listed", F.lit(0.0))
    ).checkpoint(eager=True)
    positives = labelled.agg(F.sum("y"), F.count(F.lit(1))).first()
    pos, total = float(positives[0] or 0.0), float(positives[1] or 0)
    weight_pos = 0.5 * total / pos if pos else 1.0
    weight_neg = 0.5 * total / (total - pos) if total > pos else 1.0
    weighted = labelled.withColumn("w", F.when(F.col("y") == 1.0, weight_pos).otherwise(weight_neg))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f for f in FEATURES if f != "contract"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=0.01, maxIter=100),
        ]
    )
    scored = pipeline.fit(weighted).transform(weighted)
    score = vector_to_array("probability")[1]
    return scored.select("address", score.alias("score"), (score >= 0.5).alias("predicted"), (F.col("y") == 1.0).alias("listed"))


def address_behaviour_clusters(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Addresses grouped into ``k`` behaviour clusters by k-means over standardised features."""
    features = address_features(tx_lines, contract_lines).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(features).transform(features)
    return clustered.select("address", F.col("cluster").cast("int").alias("cluster"), *FEATURES)


def weekly_gas_price_series(tx_lines: DataFrame) -> DataFrame:
    """Mean gas price in Gwei per calendar week, weeks starting on Monday (UTC)."""
    rows = transaction_fields(tx_lines, [TS, "gas_price"]).where(
        F.col("block_timestamp").isNotNull() & F.col("gas_price").isNotNull()
    )
    day = utc_day("block_timestamp")
    week_start = F.date_sub(day, F.weekday(day))
    return rows.groupBy(week_start.alias("week_start")).agg(
        (F.sum("gas_price").cast("double") / F.count(F.lit(1)) / WEI_PER_GWEI).alias("avg_gas_price_gwei")
    )


def gas_price_forecast(tx_lines: DataFrame, lags: int = 4) -> DataFrame:
    """Fitted and next-week forecasts of mean gas price from the previous ``lags`` weeks.

    A linear regression on log prices of the preceding weeks is fitted over the weekly history, one
    row per week, and applied to the latest weeks to forecast the week after the last observed one.
    A week without transactions has the price of the last week before it.  The series is bounded by
    the calendar.
    """
    series = weekly_gas_price_series(tx_lines).withColumn("log_price", F.log1p("avg_gas_price_gwei")).checkpoint(eager=True)
    last = series.agg(F.max("week_start").alias("last")).select(F.date_add("last", 7).alias("week_start"))
    extended = series.unionByName(last.select("week_start", F.lit(None).cast("double").alias("avg_gas_price_gwei"), F.lit(None).cast("double").alias("log_price")))
    order = Window.orderBy(F.floor(F.unix_date("week_start") / 7))
    lagged = extended
    for i in range(1, lags + 1):
        lagged = lagged.withColumn(f"lag{i}", F.last("log_price", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -i)))
    usable = lagged.dropna(subset=[f"lag{i}" for i in range(1, lags + 1)])
    assembler = VectorAssembler(inputCols=[f"lag{i}" for i in range(1, lags + 1)], outputCol="features", handleInvalid="skip")
    training = assembler.transform(usable.where(F.col("log_price").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01).fit(training)
    predicted = model.transform(assembler.transform(usable))
    return predicted.select(
        "week_start",
        "avg_gas_price_gwei",
        F.expm1("prediction").alias("forecast_gwei"),
        F.col("avg_gas_price_gwei").isNull().alias("is_forecast"),
    )


def transaction_anomaly_scores(tx_lines: DataFrame) -> DataFrame:
    """How unusual each transaction's value, gas and gas price are within its UTC month.

    Each measure is taken on a log scale and standardised by its month's mean and standard
    deviation (one row per calendar month, broadcast to the lines); the score is the root mean square of the
    three standard scores.
    """
    rows = transaction_fields(tx_lines, [TS, ("hash", "raw"), "value", "gas", "gas_price"], keep=("src_file", "line_no")).where(
        F.col("block_timestamp").isNotNull() & F.col("value").isNotNull() & F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
    )
    logged = rows.select(
        "src_file", "line_no", "hash",
        month_key(utc_day("block_timestamp")).alias("month"),
        F.log10(F.greatest(F.col("value").cast("double"), F.lit(0.0)) + 1).alias("x_value"),
        F.log10(F.greatest(F.col("gas").cast("double"), F.lit(0.0)) + 1).alias("x_gas"),
        F.log10(F.greatest(F.col("gas_price").cast("double"), F.lit(0.0)) + 1).alias("x_gas_price"),
    )
    measures = ["x_value", "x_gas", "x_gas_price"]
    stats = logged.groupBy("month").agg(
        *[F.avg(m).alias(f"{m}_mean") for m in measures], *[F.stddev_pop(m).alias(f"{m}_sd") for m in measures]
    )
    joined = logged.join(F.broadcast(stats), "month")
    z = {m: F.when(F.col(f"{m}_sd") > 0, (F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd")).otherwise(0.0) for m in measures}
    score = F.sqrt((z["x_value"] ** 2 + z["x_gas"] ** 2 + z["x_gas_price"] ** 2) / 3)
    return joined.select(
        "src_file", "line_no", "hash", month_key_label("month").alias("month"),
        z["x_value"].alias("z_value"), z["x_gas"].alias("z_gas"), z["x_gas_price"].alias("z_gas_price"),
        score.alias("anomaly_score"),
    )


__all__ = [
    "address_behaviour_clusters",
    "erc20_contract_classifier",
    "gas_price_forecast",
    "scam_address_classifier",
    "transaction_anomaly_scores",
]
