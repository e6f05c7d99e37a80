"""A 30-day revisit risk model for emergency visits, trained and scored with Spark ML.

Features are what is known when a visit starts: the patient's earliest known
age, sex and payer (stable attributes), the visit's payer, the three-character
category of the principal diagnosis, the hospital, and how many earlier
visits the patient has (as a category). The gap to the previous visit is left out because
the label is a function of it.

Patients, not visits, are split into training and held-out sets by a seeded
hash, so no patient contributes to both. The pipeline (string indexing,
one-hot encoding, imputation, logistic regression) trains with Spark's
distributed optimizer; scoring is a map over the visits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import timeline as tl
from carepath.plans.emergency import DEFAULT_SEED, emergency_visits, patient_draw

CATEGORICAL = ["first_sex", "first_payer", "PAY1", "dx_group", "DSHOSPID", "history"]
NUMERIC = ["first_age"]
TRAIN_FRACTION = 0.8


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linkable visits with features, label and the patient-level split."""
    visits = tl.prepare(emergency_visits(
        spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "AGE", "FEMALE", "PAY1", "DX1", "DSHOSPID"]))
    seq = tl.sequence(
        visits, "VisitLink", tl.ORDER_BY_DAY_KEY, prev={"prev_DaysToEvent": "DaysToEvent"},
        first_nonnull={"first_age": "AGE", "first_sex": "FEMALE", "first_payer": "PAY1"}, position="_pos",
    )
    flags = tl.flag_revisits(seq)
    return flags.select(
        "KEY", "VisitLink", "DaysToEvent",
        F.col("revisit_30day").cast("double").alias("label"),
        F.col("first_age").cast("double").alias("first_age"),
        (F.col("_pos") - 1).cast("double").alias("prior_visits"),
        # Earlier visits as a category: a first visit can never be a revisit,
        # and the effect of more history is not linear.
        F.when(F.col("_pos") == 1, "none").when(F.col("_pos") == 2, "one").when(F.col("_pos") <= 4, "few")
        .when(F.col("_pos") <= 11, "several").otherwise("many").alias("history"),
        F.coalesce("first_sex", F.lit("?")).alias("first_sex"),
        F.coalesce("first_payer", F.lit("?")).alias("first_payer"),
        F.coalesce("PAY1", F.lit("?")).alias("PAY1"),
        F.coalesce(F.upper(F.substring(F.trim("DX1"), 1, 3)), F.lit("?")).alias("dx_group"),
        F.coalesce("DSHOSPID", F.lit("?")).alias("DSHOSPID"),
        F.when(patient_draw("VisitLink", DEFAULT_SEED + 1) < TRAIN_FRACTION, F.lit("train"))
        .otherwise(F.lit("heldout")).alias("split"),
    )


def revisit_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="frequencyDesc")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_im" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_im" for c in NUMERIC],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, lr])


def train(frame: DataFrame) -> PipelineModel:
    return revisit_pipeline().fit(frame.where(F.col("split") == "train"))


def heldout_auc(model: PipelineModel, frame: DataFrame) -> float:
    scored = model.transform(frame.where(F.col("split") == "heldout"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Every visit with its revisit probability and predicted class."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(frame).select(
        "KEY", "VisitLink", "DaysToEvent", F.col("label").cast("int").alias("revisit_30day"), "split",
        vector_to_array("probability")[1].alias("revisit_probability"),
        F.col("prediction").cast("int").alias("predicted_revisit"),
    )


def revisit_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training patients and score every emergency visit."""
    frame = model_frame(spark, tables_dir)
    return score(train(frame), frame)
