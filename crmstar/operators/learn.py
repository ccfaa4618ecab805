"""Lead-conversion model: train on older leads, score newer ones.

Features come from the leakage-free training table (source, industry,
rating, company size, employee count and the owner's history before the
lead was created).  A ``pyspark.ml`` pipeline indexes and one-hot encodes
the categories (unseen values get their own bucket), assembles a vector and
fits a logistic regression, all as distributed Spark jobs; scoring is a
vectorised transform.  The fitted pipeline is saved so a scoring run can
reuse it without retraining.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["lead_source", "industry", "rating", "company_size"]


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric and categorical columns the pipeline reads."""
    prior = F.col("owner_prior_leads").cast("double")
    conv = F.col("owner_prior_conversions").cast("double")
    employees = F.col("number_of_employees").cast("double")
    out = features.withColumns({
        "f_log_employees": F.log1p(F.greatest(F.coalesce(employees, F.lit(0.0)), F.lit(0.0))),
        "f_employees_known": F.col("number_of_employees").isNotNull().cast("double"),
        "f_log_prior_leads": F.log1p(F.coalesce(prior, F.lit(0.0))),
        "f_owner_rate": F.when(prior > 0, conv / prior).otherwise(F.lit(0.0)),
    })
    for c in CATEGORICAL:
        out = out.withColumn(f"c_{c}", F.coalesce(F.col(c), F.lit("(missing)")))
    return out


def build_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=[f"c_{c}" for c in CATEGORICAL],
                            outputCols=[f"i_{c}" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in CATEGORICAL],
                            outputCols=[f"v_{c}" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"v_{c}" for c in CATEGORICAL] + [
            "f_log_employees", "f_employees_known", "f_log_prior_leads", "f_owner_rate"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train(features: DataFrame, cutoff: _dt.datetime) -> PipelineModel:
    """Fit on leads created before ``cutoff``."""
    rows = model_inputs(features)
    training = rows.where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return build_pipeline().fit(training.withColumn("label", F.col("label").cast("double")))


def score(model: PipelineModel, features: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """(lead_id, conversion_score) for leads created on or after ``cutoff``."""
    rows = model_inputs(features)
    later = rows.where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    scored = model.transform(later.drop("label"))
    return scored.select("lead_id",
                         vector_to_array("probability")[1].alias("conversion_score"))
