"""A one-year mortality model over the CDM, trained and applied with Spark ML.

Each person's index visit is their latest visit starting at least a year
before the end of the data (and not after their death), so the year after
it is fully observed. The label is a death in the year after the index
start. Features come from the person's record before the index: age,
gender, prior visits (all and inpatient), prior diagnoses (rows and distinct
concepts), prior drug exposures and years since the first visit. All
features are per-person aggregations joined on person_id; training and
scoring are distributed (Spark ML logistic regression). Persons are split
into training and held-out sets by a hash of their id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmflow.operators.visits import VISIT_CONCEPTS

HORIZON_DAYS = 365
FEATURES = ["age", "is_male", "prior_visits", "prior_inpatient_visits", "prior_conditions",
            "prior_condition_concepts", "prior_drugs", "years_in_record"]


def index_visits(visit_occurrence: DataFrame, death: DataFrame) -> DataFrame:
    """(person_id, index_date, first_visit_date, died_within_year) per eligible person."""
    data_end = visit_occurrence.agg(F.max("visit_end_date")).first()[0]
    died = death.groupBy("person_id").agg(F.min("death_date").alias("__died"))
    visits = (visit_occurrence.select("person_id", "visit_start_date", F.lit(data_end).alias("__end"))
              .join(died, "person_id", "left"))
    eligible = visits.filter(
        (F.col("visit_start_date") <= F.date_sub("__end", HORIZON_DAYS))
        & (F.col("__died").isNull() | (F.col("visit_start_date") <= F.col("__died"))))
    firsts = visit_occurrence.groupBy("person_id").agg(F.min("visit_start_date").alias("first_visit_date"))
    index = eligible.groupBy("person_id").agg(F.max("visit_start_date").alias("index_date"),
                                              F.first("__died").alias("__died"))
    return index.join(firsts, "person_id").select(
        "person_id", "index_date", "first_visit_date",
        (F.col("__died").isNotNull() & (F.col("__died") > F.col("index_date"))
         & (F.datediff("__died", "index_date") <= HORIZON_DAYS)).cast("double").alias("label"))


def features(person: DataFrame, visit_occurrence: DataFrame, condition_occurrence: DataFrame,
             drug_exposure: DataFrame, index: DataFrame) -> DataFrame:
    """Per eligible person: the feature columns computed from records before the index date."""
    at = index.select("person_id", "index_date")
    prior_visits = (visit_occurrence.join(at, "person_id")
                    .filter(F.col("visit_start_date") < F.col("index_date"))
                    .groupBy("person_id").agg(
                        F.count(F.lit(1)).alias("prior_visits"),
                        F.count(F.when(F.col("visit_concept_id") == VISIT_CONCEPTS["inpatient"], 1))
                        .alias("prior_inpatient_visits")))
    prior_conditions = (condition_occurrence.join(at, "person_id")
                        .filter(F.col("condition_start_date") < F.col("index_date"))
                        .groupBy("person_id").agg(
                            F.count(F.lit(1)).alias("prior_conditions"),
                            F.countDistinct("condition_concept_id").alias("prior_condition_concepts")))
    prior_drugs = (drug_exposure.join(at, "person_id")
                   .filter(F.col("drug_exposure_start_date") < F.col("index_date"))
                   .groupBy("person_id").agg(F.count(F.lit(1)).alias("prior_drugs")))
    out = (index.join(person.select("person_id", "year_of_birth", "gender_concept_id"), "person_id")
           .join(prior_visits, "person_id", "left").join(prior_conditions, "person_id", "left")
           .join(prior_drugs, "person_id", "left"))
    return out.select(
        "person_id", "index_date", "label",
        (F.year("index_date") - F.col("year_of_birth")).cast("double").alias("age"),
        (F.col("gender_concept_id") == 8507).cast("double").alias("is_male"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
          ("prior_visits", "prior_inpatient_visits", "prior_conditions", "prior_condition_concepts",
           "prior_drugs")],
        (F.datediff("index_date", "first_visit_date") / 365.25).alias("years_in_record"))


def held_out(person_id_col: str = "person_id", folds: int = 5) -> F.Column:
    """True for the held-out fifth of persons (by a hash of the id)."""
    return (F.abs(F.xxhash64(F.col(person_id_col))) % folds) == 0


def death_risk_model(person: DataFrame, visit_occurrence: DataFrame, condition_occurrence: DataFrame,
                     drug_exposure: DataFrame, death: DataFrame) -> tuple[DataFrame, float | None]:
    """Scores for every eligible person and the held-out area under the ROC curve.

    Returns (scores, auc); auc is None when the held-out set lacks one class.
    """
    index = index_visits(visit_occurrence, death)
    table = features(person, visit_occurrence, condition_occurrence, drug_exposure, index)
    table = table.withColumn("split", F.when(held_out(), F.lit("test")).otherwise(F.lit("train")))
    table = table.na.fill(0.0, subset=FEATURES).checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = table.filter(F.col("split") == "train")
    model = pipeline.fit(train)
    # The risk as plain column arithmetic, so that the result holds no model objects.
    scaler, regression = model.stages[1], model.stages[2]
    odds = F.lit(float(regression.intercept))
    for name, weight, mean, spread in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if spread > 0:
            odds += F.lit(float(weight / spread)) * (F.col(name) - F.lit(float(mean)))
    scored = table.withColumn("risk", 1 / (1 + F.exp(-odds)))
    test = scored.filter(F.col("split") == "test")
    auc = None
    labels = test.agg(F.countDistinct("label").alias("n")).first()["n"]
    if labels == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk",
                                            metricName="areaUnderROC").evaluate(test)
    out = scored.select("person_id", "index_date", F.col("label").cast("boolean").alias("died_within_year"),
                        "risk", "split")
    return out, auc
