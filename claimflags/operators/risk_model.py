"""Readmission risk model over denominator index stays.

A logistic regression (Spark ML) trained on stays discharged in earlier
years and used to score a later year. Features come from the stay and the
member's earlier history only: length of stay, service category, diagnosis
chapter, age at discharge and inpatient stays discharged in the prior 365
days. Readmission flags and pointers are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflags.functions import never_broadcast
from claimflags.operators.reports import null_safe_join, stay_outcomes
from claimflags.session import checkpoint_root

STAY_KEY = ["member_id", "prm_fromdate_case", "prm_todate_case"]
PRIOR_DAYS = 365


def prior_stay_counts(stays: DataFrame, days: int = PRIOR_DAYS) -> DataFrame:
    """Per (member, discharge date): stays discharged in the ``days`` before it.

    Stays are first counted per member and discharge date, a table bounded
    by members times calendar days, so the per-member range window runs
    over dates rather than over all of a member's stays.
    """
    per_day = (stays.where(F.col("prm_todate_case").isNotNull())
               .groupBy("member_id", "prm_todate_case").agg(F.count("*").alias("_n"))
               .withColumn("_day", F.datediff("prm_todate_case", F.lit("1970-01-01"))))
    window = (Window.partitionBy("member_id").orderBy("_day")
              .rangeBetween(-days, -1))
    return per_day.select("member_id", "prm_todate_case",
                          F.coalesce(F.sum("_n").over(window), F.lit(0)).cast("double")
                          .alias("prior_stays"))


def model_frame(flags: DataFrame, stays: DataFrame, births: DataFrame) -> DataFrame:
    """One row per denominator index stay with features, label and discharge year."""
    outcomes = stay_outcomes(flags).where(F.col("in_denominator"))
    df = null_safe_join(outcomes, stays.select(*STAY_KEY, "prm_line", "icddiag1"), STAY_KEY)
    # Birth dates ride on the per-(member, discharge date) prior counts, so
    # the member-keyed lookup meets at most one row per member and day.
    per_discharge = prior_stay_counts(stays).join(
        never_broadcast(births.select("member_id", "dob")), "member_id", "left")
    df = df.join(never_broadcast(per_discharge), ["member_id", "prm_todate_case"], "left")
    return df.select(
        *STAY_KEY,
        F.year("prm_todate_case").alias("discharge_year"),
        F.col("in_numerator").cast("double").alias("label"),
        F.coalesce(F.datediff("prm_todate_case", "prm_fromdate_case"), F.lit(0))
        .cast("double").alias("length_days"),
        F.coalesce(F.col("prm_line"), F.lit("?")).alias("service_line"),
        F.coalesce(F.upper(F.substring("icddiag1", 1, 1)), F.lit("?")).alias("dx_chapter"),
        F.coalesce(F.datediff("prm_todate_case", "dob") / F.lit(365.25), F.lit(0.0))
        .cast("double").alias("age_years"),
        F.coalesce(F.col("prior_stays"), F.lit(0.0)).alias("prior_stays"))


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in ["service_line", "dx_chapter"]]
    encoder = OneHotEncoder(inputCols=["service_line_idx", "dx_chapter_idx"],
                            outputCols=["service_line_vec", "dx_chapter_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["length_days", "age_years", "prior_stays", "service_line_vec",
                   "dx_chapter_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def readmission_risk_scores(flags: DataFrame, stays: DataFrame, births: DataFrame,
                            train_years: tuple[int, int] = (2016, 2018),
                            score_year: int = 2019) -> DataFrame:
    """Fit on stays discharged in ``train_years`` and score ``score_year``."""
    checkpoint_root(flags.sparkSession)
    # The fit makes many passes over the training rows; checkpointing the
    # frame cuts the measure's lineage so each pass reads it back directly.
    frame = model_frame(flags, stays, births).checkpoint()
    train = frame.where(F.col("discharge_year").between(*train_years))
    score = frame.where(F.col("discharge_year") == score_year)
    fitted = risk_pipeline().fit(train)
    return fitted.transform(score).select(
        *STAY_KEY, vector_to_array("probability")[1].alias("risk_score"))
