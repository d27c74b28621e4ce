"""Models fitted with Spark ML over flight records.

Both fits are distributed: the linear model aggregates the normal equations in one pass,
and the logistic model runs L-BFGS whose gradient is a distributed aggregate each step. Only
the fitted coefficients (one per feature) return to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRIVAL_FEATURES = ["DepDelay", "TaxiOut", "Distance"]


def arrival_delay_linear_model(flights: DataFrame) -> DataFrame:
    """Least-squares coefficients of ArrDelay = b0 + b1 DepDelay + b2 TaxiOut + b3 Distance.

    Training rows are flights neither cancelled nor diverted with all four values present;
    repeated rows count. The normal-equation solver gives the exact unpenalised optimum.
    One row per term: intercept, DepDelay, TaxiOut, Distance.
    """
    present = F.lit(True)
    for name in ["ArrDelay", *ARRIVAL_FEATURES]:
        present = present & F.col(name).isNotNull()
    rows = flights.where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & present)
    data = VectorAssembler(inputCols=ARRIVAL_FEATURES, outputCol="features").transform(
        rows.select(F.col("ArrDelay").cast("double").alias("label"),
                    *[F.col(c).cast("double").alias(c) for c in ARRIVAL_FEATURES])
    )
    model = LinearRegression(
        solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
        fitIntercept=True,
    ).fit(data)
    terms = [("intercept", float(model.intercept))] + [
        (name, float(value)) for name, value in zip(ARRIVAL_FEATURES, model.coefficients.toArray())
    ]
    schema = T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
    )
    return flights.sparkSession.createDataFrame(terms, schema)


def cancellation_probability_model(flights: DataFrame, l2: float = 0.0005) -> DataFrame:
    """Logistic model of cancellation from carrier and month; one row per (carrier, Month).

    Features are an intercept plus one indicator per carrier and per month (no level is
    dropped, which the penalty makes well-posed). Weights minimise mean log loss plus `l2`
    times the sum of squared weights, the intercept unpenalised. Spark's objective adds
    regParam / 2 times that sum, so regParam = 2 × `l2`, on unstandardised features.

    With only indicator features the loss depends on each (carrier, Month) cell's counts
    alone, so the flights are first aggregated to cells and the model trains on two
    weighted rows per cell (cancelled and not). That is the same objective, but the
    optimiser's passes read a table the size of carriers × months instead of every flight.
    """
    cells = flights.groupBy("UniqueCarrier", "Month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Cancelled") == 1).alias("k")
    )
    outcome = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("k").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("k")).cast("double").alias("weight")),
    )
    keyed = cells.select(
        "UniqueCarrier",
        "Month",
        F.coalesce(F.col("UniqueCarrier"), F.lit("")).alias("carrier_key"),
        F.coalesce(F.col("Month").cast("string"), F.lit("")).alias("month_key"),
        F.inline(outcome),
    )
    training = keyed.where(F.col("weight") > 0)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["carrier_key", "month_key"],
                          outputCols=["carrier_ix", "month_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["carrier_ix", "month_ix"],
                          outputCols=["carrier_vec", "month_vec"], dropLast=False,
                          handleInvalid="keep"),
            VectorAssembler(inputCols=["carrier_vec", "month_vec"], outputCol="features"),
            LogisticRegression(
                regParam=2.0 * l2, elasticNetParam=0.0, standardization=False,
                fitIntercept=True, weightCol="weight", maxIter=500, tol=1e-10,
            ),
        ]
    )
    fitted = pipeline.fit(training)
    scored = fitted.transform(
        keyed.where(F.col("label") == 1.0).select("UniqueCarrier", "Month", "carrier_key", "month_key")
    )
    return scored.select(
        "UniqueCarrier",
        "Month",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
