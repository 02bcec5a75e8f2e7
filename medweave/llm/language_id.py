"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

The models are the byte context trees of ``partial_matching``. Their counts are aggregated over all labelled texts and
stored in a table. Scoring broadcasts the models in size-bounded batches and takes one shuffle-free pass per batch.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medweave.llm.corpus import unique_column_name
from medweave.llm.partial_matching import (
    LABEL_BITS,
    MAX_ORDER,
    ContextTree,
    compute_code_lengths,
    count_ngrams,
)
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize, release
from medweave.sources.tables import load_table, save_table

UNDETERMINED = "und"
ORDER = 4
MAX_ENTRIES = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Contexts are ranked by frequency on a log scale, with this many ranks per doubling.
_RANKS_PER_DOUBLING = 8
# Each tree entry stores a key and a cost, plus at most one context with its own key and cost.
_ENTRY_BYTES = 32
_PREDICTION_TYPE = "struct<lang_pred string, score double, bits double>"
_MODELS_TABLE = "language_models"


class LanguageModels(NamedTuple):
    """Fitted models: ``table(lang, keys, counts)`` with one row per language, and the maximum context length."""

    table: DataFrame
    order: int

    def save(self, folder: str) -> Self:
        """Save the models to a folder for reuse on other corpora, and return them backed by the saved table."""
        saved_df = save_table(
            self.table.withColumn("order", F.lit(self.order)), folder, _MODELS_TABLE
        )
        return self._replace(table=saved_df.drop("order"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the models written by ``save``."""
        saved_df = load_table(spark, folder, _MODELS_TABLE)
        return cls(
            saved_df.drop("order"),
            saved_df.agg(F.zeroifnull(F.max("order"))).first()[0],
        )

    def shelves(
        self, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> Iterator[dict[str, ContextTree]]:
        """Yield the trees sorted by language, in batches of up to ``max_bytes``. An oversized tree is yielded alone."""
        langs, batch_entries = [], 0
        for lang, num_entries in (
            self.table.select("lang", F.size("keys")).orderBy("lang").toLocalIterator()
        ):
            if langs and (batch_entries + num_entries) * _ENTRY_BYTES > max_bytes:
                yield self._trees(langs[0], langs[-1])
                langs, batch_entries = [], 0
            langs.append(lang)
            batch_entries += num_entries
        if langs:
            yield self._trees(langs[0], langs[-1])

    def _trees(self, first_lang: str, last_lang: str) -> dict[str, ContextTree]:
        rows = (
            self.table.filter(F.col("lang").between(first_lang, last_lang))
            .toArrow()
            .sort_by("lang")
        )
        return {
            lang.as_py(): ContextTree.of(
                keys.values.to_numpy(), counts.values.to_numpy()
            )
            for lang, keys, counts in zip(*rows.columns)
        }


def count_contexts(labelled_df: DataFrame, order: int = ORDER) -> DataFrame:
    """Count how often each byte follows each context of up to ``order`` bytes, as ``(lang, key, count)``.

    Tasks count only the longest contexts. Counts for the shorter ones are rolled up from those.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_rows = 2**LABEL_BITS
        for chunk in (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        ):
            langs = chunk["lang"].dictionary_encode()
            for ngrams, labels, counts in count_ngrams(
                chunk["text"].to_pylist(), langs.indices.to_numpy(), order
            ):
                yield pa.record_batch(
                    {
                        "lang": langs.dictionary.take(labels),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    texts = labelled_df.select("lang", F.col("text").cast("binary")).dropna()
    total = F.sum("count").alias("count")
    ngram_counts = (
        texts.mapInArrow(count_partition, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(total)
    )
    keys = F.array(
        *(F.col("gram") % 256**size + 256**size for size in range(1, order + 2))
    )
    return (
        ngram_counts.withColumn("key", F.explode(keys))
        .groupBy("lang", "key")
        .agg(total)
    )


def _keep_top_contexts(counts: DataFrame, max_entries: int) -> DataFrame:
    """Prune each language to its most frequent contexts, up to ``max_entries`` entries in total.

    A context is at least as frequent as any longer context it is a suffix of, so the result is still a tree. The root
    is always kept.
    """
    context_window = Window.partitionBy(
        "lang", F.shiftright("key", 8)
    )  # At most 256 rows per partition.
    ranked = counts.withColumn(
        "rank",
        F.floor(_RANKS_PER_DOUBLING * F.log2(F.sum("count").over(context_window))),
    )
    running_total = F.sum(F.count("*")).over(
        Window.partitionBy("lang").orderBy(F.desc("rank"))
    )
    rank_flags = ranked.groupBy("lang", "rank").agg(
        (running_total <= max_entries).alias("fits")
    )
    return (
        skew_join(ranked, rank_flags, ["lang", "rank"])
        .filter("fits OR key < 512")
        .select(counts.columns)
    )


def fit_language_models(
    labelled_df: DataFrame, order: int = ORDER, max_entries: int = MAX_ENTRIES
) -> LanguageModels:
    """Fit one model per ``lang`` on the full ``text`` of all its rows.

    Any number of languages is supported. Each tree is pruned to at most ``max_entries`` counts, or to just its root,
    so its depth adapts to the data and its size is bounded. Rows with a null language or a null or empty text are
    skipped, duplicate rows each count, other columns are ignored, and empty input produces no models.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    counts = materialize(count_contexts(labelled_df, order))
    entries = (
        _keep_top_contexts(counts, max_entries)
        .groupBy("lang")
        .agg(F.collect_list(F.struct("key", "count")).alias("all"))
    )
    table = materialize(
        entries.select("lang", "all.key", "all.count").toDF("lang", "keys", "counts")
    )
    release(counts)
    return LanguageModels(table, order)


def _predict_language(
    langs: list[str], broadcast_trees: Broadcast, order: int
) -> Column:
    """Return the best of ``langs`` for each text, with its probability among them and its code length in bits.

    The result is null for texts without a letter.
    """

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict(texts: pa.Array) -> pa.Array:
        code_lengths = compute_code_lengths(
            texts.fill_null(b"").to_pylist(), broadcast_trees.value, order
        )
        best_lang = pa.array(langs).take(code_lengths.argmin(axis=1))
        min_bits = code_lengths.min(axis=1)
        columns = [
            best_lang,
            1 / np.exp2(min_bits[:, None] - code_lengths).sum(axis=1),
            min_bits,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])

    return F.when(F.col("text").rlike(r"\p{L}"), predict(F.col("text").cast("binary")))


def _merge_predictions(left: Column, right: Column) -> Column:
    """Merge the predictions of two model batches and renormalise the score. Ties go to ``left``."""
    min_bits = F.least(left["bits"], right["bits"])
    best_lang = F.when(right["bits"] < left["bits"], right["lang_pred"]).otherwise(
        left["lang_pred"]
    )
    left_mass, right_mass = (
        F.pow(2, min_bits - pred["bits"]) / pred["score"] for pred in (left, right)
    )
    return F.struct(best_lang, 1 / (left_mass + right_mass), min_bits).cast(
        _PREDICTION_TYPE
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, replacing any existing columns with those names.

    The score is the predicted language's probability, normalised over all models. A high ``bits_per_byte`` indicates
    a text in none of the known languages. Ties go to the language whose name sorts first. A text that is null or has
    no letter gets ``und``, a score of 0 and null bits, as does every text if there are no models. Texts are never
    truncated. Only the text is read, so duplicate rows get the same result. Empty input produces empty output.

    If the models exceed ``max_broadcast_bytes``, they are broadcast in batches and the rows are materialized between
    batches. This limit does not affect the result.
    """
    pred_col = unique_column_name(docs, "_found")
    checkpoints = []
    broadcast_trees = None
    scored_df = docs.withColumn(pred_col, F.lit(None).cast(_PREDICTION_TYPE))
    for batch_idx, model_batch in enumerate(models.shelves(max_broadcast_bytes)):
        if batch_idx:
            checkpoints.append(scored_df := materialize(scored_df))
            release(*checkpoints[:-1])
            broadcast_trees.destroy()
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(
            list(model_batch.values())
        )
        pred = _predict_language(list(model_batch), broadcast_trees, models.order)
        scored_df = scored_df.withColumn(
            pred_col, _merge_predictions(F.col(pred_col), pred) if batch_idx else pred
        )
    output_cols = {
        "lang_pred": F.coalesce(f"{pred_col}.lang_pred", F.lit(UNDETERMINED)),
        "score": F.zeroifnull(f"{pred_col}.score"),
        "bits_per_byte": F.try_divide(f"{pred_col}.bits", F.octet_length("text")),
    }
    return scored_df.withColumns(output_cols).drop(pred_col)
