"""Track processed files so that incremental runs read only new and modified ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.sources.keyed_table import KeyedTable
from medweave.sources.paths import qualify_path


class ProcessedFileLedger:
    """Records each processed file in the ``source`` folder with a fingerprint (``stamp``) taken at listing time.

    The fingerprint is taken before the file is read and committed only after its results are stored, so a file is
    reprocessed if it changes in between or the job is interrupted. Ledgers for several folders may share one ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        self._table = KeyedTable(
            spark,
            path,
            ["source", "file_path"],
            "source string, file_path string, stamp string",
        )
        self._source = F.lit(qualify_path(spark, source))

    def stamped(self, listing: DataFrame, *extra_columns: str) -> DataFrame:
        """Add each file's ``stamp`` (size, mtime and ``extra_columns``) and a ``done`` flag if already processed."""
        processed = (
            self._table.current().filter(F.col("source") == self._source).drop("source")
        )
        files = listing.withColumn(
            "stamp", F.struct("size", "modified", *extra_columns).cast("string")
        )
        return files.join(
            processed.withColumn("done", F.lit(True)), ["file_path", "stamp"], "left"
        ).fillna({"done": False})

    def note(self, files: DataFrame) -> None:
        """Mark files returned by ``stamped`` as processed."""
        self._table.upsert(files.withColumn("source", self._source))
