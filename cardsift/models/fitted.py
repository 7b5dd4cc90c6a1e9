"""Fitted fraud models: scoring, saving and loading."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.models.binning import BLOCK_ROWS, bin_counts
from cardsift.models.features import FeatureEncoding
from cardsift.models.trees import Tree, concat_into_blocks, leaf_sums, to_bins
from cardsift.sources import filesystem

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class FraudModel(ABC):
    """A fitted model together with the feature encoding that it was fitted on."""

    name: str
    encoding: FeatureEncoding

    @property
    @abstractmethod
    def slot_weights(self) -> list[float]:
        """The coefficient or importance of each feature vector slot."""

    @abstractmethod
    def score(self, transactions: DataFrame) -> DataFrame:
        """Add the fraud probability ``p``, which is never null."""

    @abstractmethod
    def _save_parameters(self, path: str) -> dict:
        """Save any model artifacts and return the metadata entries needed to restore the fitted parameters."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory. Metadata is written last, so it never references missing artifacts."""
        metadata = {"name": self.name, "encoding": asdict(self.encoding)}
        filesystem.write_json(
            spark, f"{path}/{_METADATA_FILE}", metadata | self._save_parameters(path)
        )


@dataclass(frozen=True)
class RegressionModel(FraudModel):
    """A logistic regression scored with a single column expression, without building a vector per row."""

    intercept: float
    coefficients: list[float]

    @property
    def slot_weights(self) -> list[float]:
        return self.coefficients

    def log_odds(self, transactions: DataFrame) -> Column:
        """Return the log-odds of fraud for each row."""
        return self.intercept + self.encoding.dot(transactions, self.coefficients)

    def score(self, transactions: DataFrame) -> DataFrame:
        return transactions.withColumn(
            "p", 1 / (1 + F.exp(-self.log_odds(transactions)))
        )

    def _save_parameters(self, path: str) -> dict:
        return {"intercept": self.intercept, "coefficients": self.coefficients}


@dataclass(frozen=True)
class TreeModel(FraudModel):
    """A random forest or gradient-boosted model that uses MLlib for scoring and persistence."""

    classifier: ProbabilisticClassificationModel

    @property
    def slot_weights(self) -> list[float]:
        return self.classifier.featureImportances.toArray().tolist()

    def score(self, transactions: DataFrame) -> DataFrame:
        probability = vector_to_array("probability")[1].alias("p")
        return self.classifier.transform(self.encoding.encode(transactions)).select(
            *transactions.columns, probability
        )

    def _save_parameters(self, path: str) -> dict:
        trees_dir = f"trees-{uuid4().hex}"
        PipelineModel([self.classifier]).save(f"{path}/{trees_dir}")
        return {"trees": trees_dir}


@dataclass(frozen=True)
class BinnedTreeModel(FraudModel):
    """A tree ensemble fitted on binned rows. Forest leaf values are averaged; boosted ones sum to half the log-odds."""

    thresholds: list[list[float]]
    ensemble: list[Tree]
    importances: list[float]
    is_boosted: bool

    @property
    def slot_weights(self) -> list[float]:
        return self.importances

    def score(self, transactions: DataFrame) -> DataFrame:
        ensemble = self.ensemble
        thresholds = self.thresholds
        sizes = bin_counts(self.encoding, self.thresholds)

        @F.arrow_udf("double")
        def leaf_sum(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            binned_batches = (
                to_bins([column.to_numpy() for column in columns], thresholds, sizes)
                for columns in batches
            )
            for bins in concat_into_blocks(binned_batches, BLOCK_ROWS):
                yield pa.array(leaf_sums(ensemble, bins))

        raw_score = leaf_sum(*self.encoding.indexed_columns)
        probability = (
            1 / (1 + F.exp(-2 * raw_score))
            if self.is_boosted
            else raw_score / len(ensemble)
        )
        return self.encoding.index(transactions).select(
            *transactions.columns, probability.alias("p")
        )

    def _save_parameters(self, path: str) -> dict:
        return {
            name: getattr(self, name)
            for name in ("thresholds", "ensemble", "importances", "is_boosted")
        }


def load_model(spark: SparkSession, path: str) -> FraudModel:
    """Load the model most recently saved at ``path``."""
    if not filesystem.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"no model is saved at {path}")
    metadata = filesystem.read_json(spark, f"{path}/{_METADATA_FILE}")
    metadata["encoding"] = FeatureEncoding(**metadata["encoding"])
    if "ensemble" in metadata:
        return BinnedTreeModel(**metadata)
    if "trees" not in metadata:
        return RegressionModel(**metadata)
    (classifier,) = PipelineModel.load(f"{path}/{metadata.pop('trees')}").stages
    return TreeModel(classifier=classifier, **metadata)
