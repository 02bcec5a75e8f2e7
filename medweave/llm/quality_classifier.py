"""Model-based quality scoring: train a byte-level network on a bounded sample and apply it to every document."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm import byte_network
from medweave.llm.byte_network import ByteNetwork
from medweave.llm.corpus import text_or_empty
from medweave.sources.scratch import materialize, release

MAX_EXAMPLES = 4_000
MAX_EXAMPLE_BYTES = 64 * 2**20


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Collect up to ``max_examples`` untruncated texts with their labels, totaling at most ``max_bytes``.

    Rows are sampled by a hash of the id, so the sample does not depend on partitioning. Null ids, labels other than
    0 and 1, and ids with conflicting labels are dropped. If an id has several texts, the first in byte order is used.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = F.broadcast(
        consistent_labels.orderBy(*sort_keys).limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    over_budget_ids = []
    for doc_id, size in (
        examples.orderBy(*sort_keys)
        .select("doc_id", F.length("text"))
        .take(max_examples)
    ):
        if size > max_bytes:
            over_budget_ids.append(doc_id)
        else:
            max_bytes -= size
    rows = sorted(examples.filter(~F.col("doc_id").isin(over_budget_ids)).collect())
    release(examples)
    return [(bytes(row.text), int(row.label)) for row in rows]


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    steps: int = 300,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict ``labels(doc_id, label)`` from the text of ``docs`` alone.

    Training uses ``sample_training_data``, so ``max_examples`` and ``max_bytes`` bound driver memory regardless of
    corpus size. If there are no usable labels, the network scores every text 0.5.
    """
    sample = sample_training_data(docs, labels, max_examples, max_bytes)
    return byte_network.train(
        [text for text, _ in sample],
        [label for _, label in sample],
        steps,
        learning_rate,
        seed,
    )


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Return the predicted probability of label 1 for a non-null text. The weights are serialized with the task."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [network.probability(text.as_py()) for text in texts], pa.float64()
        )

    return F.arrow_udf(score_batch, "double")(text.cast("binary"))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add the columns ``score`` and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    Texts are never truncated, null texts are scored as empty strings, and identical texts get identical scores.
    Existing columns with these names are overwritten. Empty input produces empty output.
    """
    scored = docs.withColumn("score", quality_score(network, text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
