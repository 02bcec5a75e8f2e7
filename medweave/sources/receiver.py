"""Send imaging instances to a DICOM receiver from the executors."""

import io
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.sources.dicom_format import encode

_SEND_RESULT_SCHEMA = pa.schema(
    {
        "established": pa.bool_(),
        "store_status": pa.int32(),
        "start_time": pa.float64(),
        "end_time": pa.float64(),
        "send_error": pa.string(),
    }
)


class Receiver(NamedTuple):
    """The receiver's address and port, the maximum PDU size in bytes, and the per-step timeout in seconds."""

    address: str = "localhost"
    port: int = 11112
    pdu_size: int = 16_384
    timeout: float = 120


class SendResult(NamedTuple):
    """The result of one send. ``store_status`` is 0 if the instance was stored; times use the sender's clock."""

    established: bool | None
    store_status: int | None = None
    start_time: float | None = None
    end_time: float | None = None


Sender = Callable[[Receiver, dict], SendResult]
"""Sends one whole row of the instance table, offering its own class and transfer syntax."""


def store_over_network(receiver: Receiver, instance: dict) -> SendResult:
    """Send an instance via C-STORE in a dedicated association. Requires pydicom and pynetdicom on the executors."""
    from pydicom import dcmread
    from pynetdicom import AE

    dataset = dcmread(
        io.BytesIO(
            encode(dict(instance["extra"] or ()) | instance | instance["file_meta"])
        )
    )
    calling_ae = AE()
    for timeout_type in ("connection", "acse", "dimse", "network"):
        setattr(calling_ae, f"{timeout_type}_timeout", receiver.timeout)
    calling_ae.add_requested_context(
        instance["sop_class_uid"], instance["file_meta"]["transfer_syntax_uid"]
    )
    start = time.perf_counter()
    association = calling_ae.associate(
        receiver.address, receiver.port, max_pdu=receiver.pdu_size
    )
    if not association.is_established:
        return SendResult(False)
    try:
        return SendResult(
            True,
            association.send_c_store(dataset).get("Status"),
            start,
            time.perf_counter(),
        )
    finally:
        association.release()


def _try_send(sender: Sender, receiver: Receiver, instance: dict) -> dict:
    try:
        return sender(receiver, instance)._asdict()
    except ImportError:
        raise
    except Exception as error:
        return {"established": False, "send_error": repr(error)}


def send_instances_lazily(
    instances: DataFrame, receiver: Receiver, sender: Sender, *keep_columns: str
) -> DataFrame:
    """Return ``keep_columns`` and the ``SendResult`` fields for each instance.

    Instances are sent when the DataFrame is evaluated, sequentially within each task. Sender exceptions are recorded
    in ``send_error``, except ``ImportError``, which fails the job.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _try_send(sender, receiver, instance.as_py())
                for instance in batch.to_struct_array()
            ]
            columns = [
                *batch.select(keep_columns).columns,
                *pa.RecordBatch.from_pylist(results, _SEND_RESULT_SCHEMA).columns,
            ]
            yield pa.record_batch(columns, [*keep_columns, *_SEND_RESULT_SCHEMA.names])

    return instances.mapInArrow(
        send_batches,
        f"{instances.select(*keep_columns).schema.toDDL()}, {from_arrow_schema(_SEND_RESULT_SCHEMA).toDDL()}",
    )
