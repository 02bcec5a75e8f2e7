"""Text classifier that predicts a summary's review panel, for documents with no panel in the registry."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.models.storage import report_metrics, save_model
from medweave.operators.mining import get_device_texts
from medweave.operators.registry import get_registered_devices
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize
from medweave.sources.tables import save_table

NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.1


def build_labelled_examples(
    texts: DataFrame, registry: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct ``words`` of each non-empty text, labelled with its device's ``known_panel``.

    ``trained`` flags the training set: rows with a known panel and a decision date on or before ``cutoff``.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(r"\p{L}+"), 0))
    documents = get_device_texts(texts.filter(F.col("body") != "")).select(
        "file_path", "device", words.alias("words")
    )
    is_train = F.col("panel").isNotNull() & (F.col("decided") <= cutoff)
    return skew_join(
        documents, get_registered_devices(registry), "device", "left"
    ).select(
        "file_path",
        F.col("panel").alias("known_panel"),
        is_train.eqNullSafe(True).alias("trained"),
        "words",
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a naive Bayes pipeline that predicts ``predicted_panel`` from ``words``.

    Fitting is a single counting pass, so it is deterministic. Feature hashing keeps the model size
    independent of the vocabulary size.
    """
    indexer = StringIndexer(
        inputCol="known_panel", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    classifier = NaiveBayes(smoothing=SMOOTHING).fit(
        hasher.transform(indexer.transform(examples))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_panel", labels=indexer.labels
    )
    return PipelineModel([hasher, classifier, label_decoder])


def classify_panels(
    texts: DataFrame, registry: DataFrame, cutoff: date, output: str
) -> DataFrame:
    """Train on the texts of devices decided by ``cutoff`` and predict every text's panel with the saved model.

    Writes ``model``, ``predictions`` and ``metrics`` under ``output``. The metrics compare accuracy on the
    held-out labelled texts with a majority-class baseline.
    """
    documents = materialize(build_labelled_examples(texts, registry, cutoff))
    train_df = documents.filter("trained")
    if train_df.isEmpty():
        scored = documents.withColumn("predicted_panel", F.lit(None).cast("string"))
    else:
        scored = save_model(texts.sparkSession, train(train_df), output).transform(
            documents
        )
    predictions = save_table(
        scored.select("file_path", "known_panel", "trained", "predicted_panel"),
        output,
        "predictions",
    )
    holdout_counts = (
        predictions.filter("NOT trained AND known_panel IS NOT NULL")
        .groupBy("known_panel")
        .agg(
            F.count("*").alias("texts"),
            F.count_if(F.col("predicted_panel") == F.col("known_panel")).alias("right"),
        )
    )
    metrics = holdout_counts.agg(
        F.zeroifnull(F.sum("texts")).alias("texts"),
        (F.sum("right") / F.sum("texts")).alias("accuracy"),
        (F.max("texts") / F.sum("texts")).alias("baseline_accuracy"),
    )
    report_metrics(metrics, output)
    return predictions
