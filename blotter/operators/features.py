"""Feature dictionaries and the four-number feature vector of each incident.

The dictionaries are MLlib ``StringIndexer`` models: they rank the distinct
values of incident category and domestic flag by training frequency (ties by
value), so only one row per distinct value ever reaches the driver. The
assembler builds the vector ``[district, type_index, hour, domestic_index]``.
Rows whose category or flag is null or unseen in training are dropped.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vector positions and the names the model reports use for them.
FEATURE_NAMES = ("District", "crime_index", "Hour", "domestic_index")
FEATURE_INPUTS = ("district", "type_index", "hour", "domestic_index")
FEATURE_POSITIONS_NOTE = "[0]=District [1]=crime_index [2]=Hour [3]=domestic_index"

CATEGORY_INPUTS = ("primary_type", "domestic_str")
CATEGORY_OUTPUTS = ("type_index", "domestic_index")


def dictionary_stage() -> StringIndexer:
    """Indexer of category and domestic flag: 0-based by falling frequency, ties by value."""
    return StringIndexer(
        inputCols=list(CATEGORY_INPUTS),
        outputCols=list(CATEGORY_OUTPUTS),
        stringOrderType="frequencyDesc",
        handleInvalid="skip",
    )


def assembler_stage() -> VectorAssembler:
    """Assembler of the four features in their fixed order; no one-hot stage."""
    return VectorAssembler(inputCols=list(FEATURE_INPUTS), outputCol="features", handleInvalid="skip")


def fit_feature_pipeline(train: DataFrame) -> PipelineModel:
    """Fit the dictionaries on training rows only; the model applies to any frame."""
    return Pipeline(stages=[dictionary_stage(), assembler_stage()]).fit(train)


def dictionary_sizes(features: PipelineModel) -> list[int]:
    """Number of entries in each fitted dictionary."""
    indexer = features.stages[0]
    return [len(labels) for labels in indexer.labelsArray]


def index_categories(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``id, primary_type, domestic_str, type_index, domestic_index`` for rows with known values."""
    model = dictionary_stage().fit(train)
    return model.transform(rows).select("id", "primary_type", "domestic_str", *CATEGORY_OUTPUTS)


def as_array(df: DataFrame, vector: str = "features", name: str = "features") -> DataFrame:
    """Replace an ML vector column by an ``array<double>`` column."""
    return df.withColumn(name, vector_to_array(F.col(vector)).cast("array<double>"))


def assemble_features(features: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
    """Feature arrays of the rows that survive the dictionaries."""
    return as_array(features.transform(rows)).select(*keep, "features")


def feature_preview(features: PipelineModel, train: DataFrame, n: int = 5) -> DataFrame:
    """``n`` training rows with their inputs, feature vector and the position legend."""
    assembled = features.transform(train).limit(n)
    return as_array(assembled, "features", "features_vector").select(
        "primary_type",
        "district",
        "hour",
        "domestic_str",
        F.lit(FEATURE_POSITIONS_NOTE).alias("feature_positions_note"),
        "features_vector",
    )
