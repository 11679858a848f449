"""A price model learned from recorded sales."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comparo.functions.staging import stage

#: What the model knows of a sale besides its district. Sales of several lots are cheaper per m2.
_FEATURES = """
SELECT *, ln(surface) AS _size, ln(n_rows) AS _lots, CAST(n_rows > 1 AS double) AS _several,
       CAST(coalesce(pieces, 0) AS double) AS _rooms
FROM __THIS__
"""


def fit_price_model(sales: DataFrame) -> PipelineModel:
    """A linear model of the logarithm of a sale's unit price. Apply it to rows
    with ``arr``, ``surface``, ``n_rows`` and ``pieces``; it adds ``_ln_unit``.
    The fit gathers sums over the features, not rows, so it takes any number
    of sales."""
    steps = [
        SQLTransformer(statement=_FEATURES),
        StringIndexer(inputCol="arr", outputCol="_arr", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_arr"], outputCols=["_district"]),
        VectorAssembler(inputCols=["_district", "_size", "_lots", "_several", "_rooms"], outputCol="_known"),
        LinearRegression(featuresCol="_known", labelCol="_target", predictionCol="_ln_unit", regParam=1e-4, solver="normal"),
    ]
    return Pipeline(stages=steps).fit(sales.withColumn("_target", F.ln("eur_per_m2")))


def predict_latest_year(sales: DataFrame, model_path: str) -> DataFrame:
    """``(arr, id_mutation, actual, predicted)`` for the latest year's sales in
    districts with earlier sales.

    The model learns from earlier years only and is saved to ``model_path``,
    which must not exist yet. Without earlier sales there is no model and no row.
    """
    dated = stage(sales.where("date_mutation IS NOT NULL AND arr IS NOT NULL").withColumn("_year", F.year("date_mutation")), "dated-sales")
    latest = dated.agg(F.max("_year")).first()[0]
    earlier = dated.where(F.col("_year") < F.lit(latest))
    asked = dated.where(F.col("_year") == F.lit(latest)).join(earlier.select("arr").distinct(), "arr", "left_semi")
    columns = ["arr", "id_mutation", F.col("valeur_fonciere").alias("actual")]
    if earlier.isEmpty():
        return asked.select(*columns, F.lit(None).cast("double").alias("predicted"))
    fit_price_model(earlier).write().save(model_path)
    valued = PipelineModel.load(model_path).transform(asked.withColumnRenamed("valeur_fonciere", "actual"))
    return valued.select("arr", "id_mutation", "actual", (F.exp("_ln_unit") * F.col("surface")).alias("predicted"))
