"""Queries that run the corpus operators on a data directory and return reports that are cheap to store and compare.

The input tables are ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)`` and
``embeddings(vec_id, embedding)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import sha256
from medweave.llm.corpus import read_table
from medweave.llm.jaccard_join import group_near_duplicates
from medweave.llm.language_id import fit_language_models, identify_languages
from medweave.llm.line_dedup import dedup_lines
from medweave.llm.merkle_manifest import audit_corpus, build_manifest
from medweave.llm.mixing import plan_mix, assign_cyclic_weights
from medweave.llm.packing import pack_pieces
from medweave.llm.pii import redact_personal_data, train_detector
from medweave.llm.pii_examples import generate_synthetic_examples
from medweave.llm.pii_formats import BASE_FORMATS, LOOSE_FORMATS
from medweave.llm.quality_classifier import fit_quality_network, score_quality
from medweave.llm.quality_rules import evaluate_documents
from medweave.llm.secret_scan import ADDED_DETECTORS, BASE_DETECTORS, scan_secrets
from medweave.llm.spans import summarise_spans
from medweave.llm.tokens import tokenize_documents
from medweave.llm.top_k import quantize, top_k

SOURCE_WEIGHTS = (5, 2, 1)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and its counts of ``live``, ``shared`` and ``example`` secrets.

    ``source`` is used as the owner, and ``lang`` as the repository within that owner.
    """
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), F.col("source"), F.col("lang")
    )

    def count_by_verdict(verdict: str) -> Column:
        return (
            F.size(F.filter("secrets.verdict", lambda x: x == verdict))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    summary = summarise_spans(
        F.col("secrets"), list(BASE_DETECTORS), list(ADDED_DETECTORS)
    )
    return scanned.select(
        "doc_id",
        *summary,
        count_by_verdict("live"),
        count_by_verdict("shared"),
        count_by_verdict("example"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum instead of token ids."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids")).pieces


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(
        vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=5,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), total_share=1.5, max_epochs=2
    ).drop("key")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether the rules keep it, using ``source`` as the host."""
    evaluated = evaluate_documents(
        read_table(spark, data_dir, "documents"), F.col("source")
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier. A third of the ids are ``held_out`` from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(docs, fit_quality_network(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity of at least 0.9 on three-word shingles."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, using a detector trained on the built-in synthetic examples."""
    redacted = redact_personal_data(
        read_table(spark, data_dir, "documents"),
        train_detector(generate_synthetic_examples(spark)),
    )
    return redacted.select(
        "doc_id",
        *summarise_spans(
            F.col("personal_data"), list(BASE_FORMATS), list(LOOSE_FORMATS)
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines anywhere in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def audit_report(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify each document in ``copy`` against the manifest of ``original``, with a digest of its Merkle proof."""
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    return audit_corpus(copy, build_manifest(original)).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha256(siblings).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. A fifth of the ids are ``held_out`` from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
