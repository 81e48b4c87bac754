"""Model-based views of RFM profiles, trained with Spark ML.

* :func:`kmeans_clusters` groups customers by standardized log recency,
  frequency and spend, an alternative to fixed quintile scoring.
* :func:`churn_propensity` learns, from purchase history before a label
  date, which customers are lost after it.

Both run as distributed Spark ML jobs over DataFrames.  Transactions are
first rolled up to one row per customer and day, so a customer with a huge
share of the lines costs no more than its number of active days.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def kmeans_clusters(profile: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign every profile row a cluster from its recency, frequency and spend."""
    feats = profile.select(
        "track_id",
        "recency",
        "frequency",
        "monetary_value",
        F.log1p(F.greatest(F.coalesce(F.col("recency").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary_value"), F.lit(0.0)), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "track_id", "recency", "frequency", "monetary_value", F.col("cluster").cast("int")
    )


FEATURES = ("recency_days", "frequency", "active_days", "spend", "quantity", "tenure_days", "avg_line_value", "has_history")


def history_features(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled customer, features from its rows strictly before its label date.

    ``tx`` is canonical transactions; ``labels`` has ``customer_id`` and
    ``as_of`` (a date, so "before" means before its midnight).  Customers
    without earlier rows get zero features and ``has_history`` 0.
    """
    daily = (
        tx.where(F.col("tranx_date").isNotNull() & F.col("track_id").isNotNull())
        .groupBy(F.col("track_id").alias("customer_id"), F.to_date("tranx_date").alias("_d"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("amount").alias("_amt"),
            F.sum("orders").alias("_qty"),
        )
    )
    hist = daily.join(labels.select("customer_id", "as_of"), "customer_id").where(F.col("_d") < F.col("as_of"))
    agg = hist.groupBy("customer_id").agg(
        F.max("_d").alias("_last"),
        F.min("_d").alias("_first"),
        F.sum("_n").alias("frequency"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_amt").alias("spend"),
        F.sum("_qty").alias("quantity"),
    )
    j = labels.join(agg, "customer_id", "left")
    has = F.col("_last").isNotNull()
    return j.select(
        "customer_id",
        *[c for c in labels.columns if c != "customer_id"],
        F.when(has, F.datediff("as_of", "_last")).otherwise(F.lit(10000)).cast("double").alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("double").alias("frequency"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("double").alias("active_days"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"),
        F.when(has, F.datediff("as_of", "_first")).otherwise(F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.try_divide(F.col("spend"), F.col("frequency")), F.lit(0.0)).alias("avg_line_value"),
        has.cast("double").alias("has_history"),
    )


def churn_propensity(tx: DataFrame, labels: DataFrame, holdout_fifth: int = 0, seed: int = 11) -> DataFrame:
    """Train on four fifths of the labelled customers and score all of them.

    The held-out fifth is chosen by a hash of the customer id, independent of
    the label.  Returns ``customer_id``, ``in_training`` and
    ``churn_probability`` in [0, 1] for every label row.
    """
    feats = history_features(tx, labels).withColumn(
        "in_training", F.pmod(F.xxhash64("customer_id"), F.lit(5)) != F.lit(holdout_fifth)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_x")
    data = assembler.transform(feats).withColumn("_y", F.col("churned").cast("double"))
    model = GBTClassifier(featuresCol="_x", labelCol="_y", maxIter=40, maxDepth=3, seed=seed).fit(
        data.where(F.col("in_training"))
    )
    scored = model.transform(data)
    prob = vector_to_array("probability")[1]
    return scored.select("customer_id", "in_training", prob.alias("churn_probability"))
