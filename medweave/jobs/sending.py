"""Send imaging instances to a receiver, logging the outcome and timing of each transfer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.operators.archive import UID, deduplicate_by_uid, pixel_digest
from medweave.operators.skew import deduplicate_by_max, skew_join, union_all
from medweave.sources.paths import exists
from medweave.sources.receiver import (
    Receiver,
    Sender,
    send_instances_lazily,
    store_over_network,
)
from medweave.sources.scratch import materialize
from medweave.sources.tables import as_table
from medweave.sources.timing_logs import write_timing_log
from medweave.sources.waves import process_in_batches

DEFAULT_ASSOCIATIONS = 10

_INSTANCE_KEYS = [UID, "arrival_id"]
_SEND_LOG_SCHEMA = f"""
    {UID} string, arrival_id bigint, outcome string, store_status int, start_time double, end_time double,
    pixel_sha256 string, send_error string, pdu_label string, logged_at timestamp"""


def format_size_label(size: int) -> str:
    """Format a chunk size in whole decimal units for timing log names, e.g. 16,384 bytes as ``16KB``."""
    return f"{size // 10**6}MB" if size % 10**6 == 0 else f"{size // 1_000}KB"


def _is_sendable() -> Column:
    return F.expr(
        "(sop_class_uid != '' AND file_meta.transfer_syntax_uid != '') IS TRUE"
    )


def _responses_to_outcomes(responses: DataFrame) -> DataFrame:
    is_connected = F.expr("established IS TRUE")
    status = F.col("store_status")
    is_stored = is_connected & (status == 0)
    outcome = (
        F.when(~is_connected, "not_connected")
        .when(status.isNull(), "no_answer")
        .when(~is_stored, "bad_status")
    )
    return responses.select(
        UID,
        "arrival_id",
        outcome.otherwise("stored").alias("outcome"),
        F.when(is_connected, status).alias("store_status"),
        *(
            F.when(is_stored, F.col(name)).alias(name)
            for name in ("start_time", "end_time", "pixel_sha256")
        ),
        "send_error",
    )


def _find_already_stored(
    instances: DataFrame, log_path: str, pdu_label: str
) -> DataFrame:
    """Return the latest ``stored`` outcome per UID at this chunk size, keeping only those matching ``instances``."""
    send_log = (
        instances.sparkSession.read.schema(_SEND_LOG_SCHEMA)
        .parquet(log_path)
        .filter(F.col("pdu_label") == pdu_label)
    )
    latest_stored = deduplicate_by_max(
        send_log.filter("outcome = 'stored'"), UID, "logged_at"
    ).drop("pdu_label", "logged_at")
    return materialize(
        skew_join(
            latest_stored, instances.select(_INSTANCE_KEYS), _INSTANCE_KEYS, "left_semi"
        )
    )


def send_instances(
    instances: DataFrame,
    output: str,
    receiver: Receiver = Receiver(),
    sender: Sender = store_over_network,
    parallelism: int = DEFAULT_ASSOCIATIONS,
    calls_per_task: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Send the latest instance of each UID once and unmodified, with at most ``parallelism`` concurrent sends.

    Instances may be received, generated or re-keyed; missing columns are treated as null. Instances without a SOP
    class or transfer syntax are ``unsendable``. All others have an ``outcome`` of ``not_connected``, ``no_answer``,
    ``bad_status`` or ``stored``. Only ``stored`` rows have timestamps and a digest of the pixel data sent.

    Outcomes are returned and appended to ``<output>/send_log`` after each batch. Timestamps are written to a timing
    log such as ``<output>/16KB.txt``, so sending at several chunk sizes produces a sweep for the latency report.

    To ``resume`` an interrupted or partially failed run, pass the same receiver and ``output``. Instances already
    logged as stored at this chunk size are skipped and keep their outcomes and timestamps.
    """
    pdu_label = format_size_label(receiver.pdu_size)
    log_path = f"{output}/send_log"

    def log_outcomes(outcomes: DataFrame) -> DataFrame:
        outcomes = materialize(outcomes)
        log_entries = outcomes.withColumns(
            {"pdu_label": F.lit(pdu_label), "logged_at": F.current_timestamp()}
        )
        log_entries.write.mode("append").parquet(log_path)
        return outcomes

    def send_batch(batch: DataFrame) -> DataFrame:
        with_digest = batch.select("*", pixel_digest())
        return log_outcomes(
            _responses_to_outcomes(
                send_instances_lazily(
                    with_digest, receiver, sender, UID, "arrival_id", "pixel_sha256"
                )
            )
        )

    latest = deduplicate_by_uid(as_table(instances, "received_instances"))
    pending = latest.filter(_is_sendable())
    previous_outcomes = []
    if resume and exists(instances.sparkSession, log_path):
        previous_outcomes.append(
            already_stored := _find_already_stored(pending, log_path, pdu_label)
        )
        pending = skew_join(
            pending, already_stored.select(_INSTANCE_KEYS), _INSTANCE_KEYS, "left_anti"
        )
    send_outcomes = union_all(
        [
            process_in_batches(
                pending, F.col(UID), send_batch, parallelism, calls_per_task
            ),
            *previous_outcomes,
        ]
    )
    unsendable = latest.filter(~_is_sendable()).select(
        UID, "arrival_id", F.lit("unsendable").alias("outcome")
    )
    write_timing_log(send_outcomes.select("start_time", "end_time"), output, pdu_label)
    return send_outcomes.unionByName(log_outcomes(unsendable.to(send_outcomes.schema)))
