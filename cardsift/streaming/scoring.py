"""Score streaming payments with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType

from cardsift.functions import signals
from cardsift.models.features import training_rows
from cardsift.models.fitted import load_model
from cardsift.models.training import LOGISTIC, train_model
from cardsift.operators.queues import SKETCH_ACCURACY
from cardsift.operators.skew import coalesce_for_sketch, skew_join
from cardsift.schemas import TRANSACTION, schema_of
from cardsift.sources import filesystem
from cardsift.sources.scratch import output_folder
from cardsift.sources.tables import read_table, table_path
from cardsift.streaming.job import ForeachBatchJob, read_parquet_stream
from cardsift.streaming.logs import BatchLog

REVIEW_QUANTILE = 0.99
_THRESHOLD_FILE = "review_threshold.json"
_SCORED_SCHEMA = schema_of(
    transaction_id=StringType(),
    is_fraud=IntegerType(),
    risk_flag=StringType(),
    p=DoubleType(),
    threshold=DoubleType(),
    for_review=BooleanType(),
)


def is_released(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a complete release: a model and its review threshold."""
    return filesystem.exists(spark, f"{path}/{_THRESHOLD_FILE}")


def release_model(
    training_data: DataFrame, path: str, model_name: str = LOGISTIC
) -> None:
    """Train and save a model, then commit its review threshold: the 99th percentile of the training scores.

    Releases are immutable, so a restarted stream produces identical scores.
    """
    spark = training_data.sparkSession
    if is_released(spark, path):
        raise FileExistsError(f"a model has been released at {path} already")
    model = train_model(training_data, model_name)
    (threshold,) = coalesce_for_sketch(model.score(training_data)).approxQuantile(
        "p", [REVIEW_QUANTILE], 1 / SKETCH_ACCURACY
    )
    model.save(spark, path)
    filesystem.commit_json(spark, f"{path}/{_THRESHOLD_FILE}", {"threshold": threshold})


class ModelScoring(ForeachBatchJob):
    """Scores transactions with a released model, joins each card's risk flag and marks high scores for review."""

    def __init__(
        self, spark: SparkSession, out: str, model_path: str, profiles: DataFrame
    ):
        super().__init__(spark, out)
        if not is_released(spark, model_path):
            raise FileNotFoundError(f"no model has been released at {model_path}")
        self.model = load_model(spark, model_path)
        self.threshold = filesystem.read_json(spark, f"{model_path}/{_THRESHOLD_FILE}")[
            "threshold"
        ]
        self.flags = profiles.select("card_id", "risk_flag")
        self.scores = BatchLog(spark, f"{out}/scores", _SCORED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.model.score(stream).select(
            "transaction_id", "card_id", "is_fraud", "p"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        review_cols = {
            "threshold": F.lit(self.threshold),
            "for_review": F.col("p") >= self.threshold,
        }
        self.scores.append(
            skew_join(batch, self.flags, "card_id").withColumns(review_cols), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read().drop("batch_id")


def stream_model_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Release the logistic regression model if no release exists, then score the test split as a stream."""
    out = f"{output_folder(spark, out)}/model_scoring"
    model_path = f"{out}/model"
    if not is_released(spark, model_path):
        release_model(
            training_rows(read_table(spark, data_dir, "card_txns")), model_path
        )
    transactions = read_parquet_stream(
        spark, table_path(data_dir, "card_txns"), TRANSACTION
    )
    job = ModelScoring(spark, out, model_path, read_table(spark, data_dir, "card_risk"))
    return job.catch_up(transactions.filter(signals.split_name() == "test"))
