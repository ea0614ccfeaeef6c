"""Return/cancel risk: a logistic model learned from stored orders' final status.

Features are built with built-in expressions and joins that aggregate first:
order size and amount, currency mismatch, weekday and hour, the product's
category and price, the customer's country, and the customer's and product's
smoothed historical return rates (taken from orders before the training window,
so no row sees its own label).  What is known of each customer and of each product
is put together first, so orders meet each of the two tables once.  The rows of the fit
are stored, since fitting reads them again and again.  Spark ML fits the
model on executors; only the coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import saved

RETURNED = ("returned", "cancelled")
_PRIOR_WEIGHT = 20.0


def _rates(train: DataFrame, key: str, prior: float) -> DataFrame:
    return train.groupBy(key).agg(
        ((F.sum("label") + F.lit(_PRIOR_WEIGHT * prior)) / (F.count(F.lit(1)) + F.lit(_PRIOR_WEIGHT))).alias(f"{key}_rate")
    )


def _features(orders: DataFrame, customers: DataFrame, products: DataFrame, prior: float, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the features; customers and products come with their return rates."""
    needed = dict.fromkeys([*keep, "customer_id", "product_id", "quantity", "total_amount", "currency_mismatch_flag", "order_timestamp_utc"])
    return (
        orders.select(*needed)
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            *keep,
            F.log1p(F.coalesce(F.col("quantity").cast("double"), F.lit(0.0))).alias("f_qty"),
            F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))).alias("f_amount"),
            F.log1p(F.coalesce(F.col("unit_price").cast("double"), F.lit(0.0))).alias("f_price"),
            F.coalesce(F.col("currency_mismatch_flag").cast("double"), F.lit(0.0)).alias("f_flag"),
            F.coalesce(F.dayofweek("order_timestamp_utc").cast("string"), F.lit("unknown")).alias("f_dow"),
            F.coalesce(F.hour("order_timestamp_utc").cast("double"), F.lit(12.0)).alias("f_hour"),
            F.coalesce(F.lower(F.col("category")), F.lit("unknown")).alias("f_category"),
            F.coalesce(F.upper(F.col("country")), F.lit("unknown")).alias("f_country"),
            F.coalesce(F.col("customer_id_rate"), F.lit(prior)).alias("f_crate"),
            F.coalesce(F.col("product_id_rate"), F.lit(prior)).alias("f_prate"),
        )
    )


def return_risk(stored_orders: DataFrame, customers: DataFrame, products: DataFrame, new_orders: DataFrame,
                split_date: dt.date = dt.date(2025, 8, 1), rates_until: dt.date = dt.date(2025, 5, 1)) -> tuple[DataFrame, float]:
    """Fit on stored orders before ``split_date``, evaluate after it, score ``new_orders``.

    Return rates of customers and products come from orders before ``rates_until``, which the fit leaves out.
    Returns (scores, test AUC); scores has record_id, order_id, risk and a band.
    """
    labelled = stored_orders.withColumn("label", F.coalesce(F.col("status").isin(list(RETURNED)), F.lit(False)).cast("double"))
    earlier = labelled.where(F.col("order_date") < F.lit(rates_until))
    train = labelled.where((F.col("order_date") >= F.lit(rates_until)) & (F.col("order_date") < F.lit(split_date)))
    test = labelled.where(F.col("order_date") >= F.lit(split_date))
    prior = earlier.agg(F.avg("label")).collect()[0][0] or 0.0
    customers = saved(customers.select("customer_id", "country").join(_rates(earlier, "customer_id", prior), "customer_id", "full"), "customer-rates")
    products = saved(products.select("product_id", "category", "unit_price").join(_rates(earlier, "product_id", prior), "product_id", "full"), "product-rates")
    cats = ["f_dow", "f_category", "f_country"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats]))
    stages.append(VectorAssembler(
        inputCols=["f_qty", "f_amount", "f_price", "f_flag", "f_hour", "f_crate", "f_prate"] + [f"{c}_v" for c in cats],
        outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(saved(_features(train, customers, products, prior, ["label"]), "risk-features"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(
        model.transform(_features(test, customers, products, prior, ["label"])))
    ids = ["record_id", "order_id", "customer_id", "product_id"]
    scored = model.transform(_features(new_orders, customers, products, prior, ids))
    risk = vector_to_array("probability")[1]
    out = scored.select(
        *ids, risk.alias("risk"),
        F.when(risk >= 0.2, "high").when(risk >= 0.08, "medium").otherwise("low").alias("band"),
    )
    return out, float(auc)
