"""MLlib pipeline stages for this library's preprocessing and feature selection, usable with any classifier."""

import json
from dataclasses import astuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from riskloom.functions.sql import quoted
from riskloom.model import Feature
from riskloom.operators.cleaning import clean_columns
from riskloom.operators.features import with_feature_vector
from riskloom.operators.profiles import NO_FOLD, ValueProfile
from riskloom.operators.selection import select_features


class FeaturePreparer(
    Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits imputation, scaling and one-hot encoding on ``inputCols``, plus feature selection if ``featureK`` is set.

    Unlike MLlib's built-in stages, it uses exact medians and the population standard deviation, and needs one scan.
    """

    featureK = Param(
        Params._dummy(),
        "featureK",
        "how many features to keep at most",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "PreparedFeatures":
        fields = self.getInputCols()
        cleaned = clean_columns(dataset, fields)
        if self.isSet(self.featureK):
            labelled = cleaned.selectExpr(
                *map(quoted, fields), f"{quoted(self.getLabelCol())} AS label"
            )
            selected = select_features(
                ValueProfile(labelled, fields), self.getOrDefault(self.featureK)
            )
            features = [entry.feature for entry in selected[NO_FOLD]]
        else:
            features = ValueProfile(
                cleaned.selectExpr(*map(quoted, fields)), fields
            ).all_features
        return PreparedFeatures(
            fitted=json.dumps([astuple(feature) for feature in features])
        )


class PreparedFeatures(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the vector column ``features``."""

    fitted = Param(
        Params._dummy(),
        "fitted",
        "the fitted features as JSON",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def features(self) -> list[Feature]:
        """Return the fitted features in vector order."""
        return [
            Feature(*values) for values in json.loads(self.getOrDefault(self.fitted))
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_feature_vector(dataset, self.features()).withColumn(
            "features", array_to_vector("features")
        )
