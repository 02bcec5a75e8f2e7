"""Fetch planned URLs on the executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.functions.text import base_name
from medweave.sources.scratch import materialize
from medweave.sources.waves import process_in_batches

DEFAULT_PARALLELISM = 8
TIMEOUT_SECONDS = 60

_RESPONSES_PER_BATCH = 16
_RESPONSE_SCHEMA = pa.schema(
    {
        "status_code": pa.int32(),
        "content_type": pa.string(),
        "body": pa.binary(),
        "fetch_error": pa.string(),
    }
)


class Response(NamedTuple):
    """An HTTP response."""

    status_code: int | None
    content_type: str | None
    body: bytes | None


Fetcher = Callable[[str], Response]
"""Returns the response for one URL, or raises if no response is received."""


def http_get(url: str) -> Response:
    """Send one GET request. HTTP error statuses are returned as normal responses."""
    try:
        response = urlopen(quote(url, safe="%/:?=&"), timeout=TIMEOUT_SECONDS)
    except HTTPError as http_error:
        response = http_error
    with response:
        return Response(
            response.status, response.headers.get("Content-Type"), response.read()
        )


def is_url(source: str) -> bool:
    """Return whether ``source`` is an HTTP(S) URL rather than a storage path."""
    return source.startswith(("http://", "https://"))


def _try_fetch(fetcher: Fetcher, url: str) -> dict:
    try:
        return fetcher(url)._asdict()
    except Exception as error:
        return {"fetch_error": repr(error)}


def fetch_documents(
    plan: DataFrame,
    fetcher: Fetcher = http_get,
    parallelism: int = DEFAULT_PARALLELISM,
    keep: Sequence[str] = (),
    commit: Callable[[DataFrame], DataFrame] = materialize,
    calls_per_task: int | None = None,
) -> DataFrame:
    """Fetch each distinct ``url`` once, with at most ``parallelism`` concurrent requests across the cluster.

    URLs are fetched with ``process_in_batches``. Each batch of responses is passed to ``commit``, which stores all
    or part of it before the next batch starts. The result is the union of everything ``commit`` returns.

    Requests are not retried: a fetch that raises produces a row with ``fetch_error``. URLs with the same base name
    are fetched in order by one task. The ``keep`` columns are passed through and must be determined by the URL.
    """

    def fetch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            schema = pa.schema([*record_batch.schema, *_RESPONSE_SCHEMA])
            for chunk in batched(record_batch.to_pylist(), _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [row | _try_fetch(fetcher, row["url"]) for row in chunk], schema
                )

    def fetch_batch(batch_df: DataFrame) -> DataFrame:
        schema = (
            f"{batch_df.schema.toDDL()}, {from_arrow_schema(_RESPONSE_SCHEMA).toDDL()}"
        )
        return commit(
            batch_df.sortWithinPartitions("url").mapInArrow(fetch_partition, schema)
        )

    urls = plan.select("url", *keep).where("url IS NOT NULL").distinct()
    return process_in_batches(
        urls, base_name(F.col("url")), fetch_batch, parallelism, calls_per_task
    )
