"""A time-partitioned log of streamed rows, so that each batch reads only the hours it affects."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.sources.paths import exists


class DayPartitionedLog:
    """An append-only table partitioned by the day of the timezone-naive timestamp in ``time_column``.

    Rows are sorted by hour within each file, so predicate pushdown skips the files and pages of other hours.

    A replayed batch is appended again, so readers must deduplicate. Old partitions can be expired once no more
    rows are expected for them.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        self._spark = spark
        self._path = path
        self._time = F.col(time_column)

    def record(self, batch_df: DataFrame, margin: timedelta) -> DataFrame:
        """Append a batch and return all logged rows for the hours within ``margin`` of any row in the batch."""
        with_day_hour_df = batch_df.withColumns(
            {"day": self._time.cast("date"), "hour": _epoch_hour(self._time)}
        )
        sorted_df = with_day_hour_df.hint("rebalance", "day").sortWithinPartitions(
            "day", "hour"
        )
        sorted_df.write.mode("append").partitionBy("day").parquet(self._path)
        hour_range = F.sequence(
            _epoch_hour(self._time - margin), _epoch_hour(self._time + margin)
        )
        hours = [
            hour
            for (hour,) in batch_df.select(F.explode(hour_range)).distinct().collect()
        ]
        partition_paths = (
            f"{self._path}/day={date(1970, 1, 1) + timedelta(day)}"
            for day in {hour // 24 for hour in hours}
        )
        reader = self._spark.read.schema(with_day_hour_df.drop("day").schema)
        log_df = reader.parquet(
            *(path for path in partition_paths if exists(self._spark, path))
        )
        return log_df.filter(f"hour IN ({', '.join(map(str, hours)) or 'NULL'})").drop(
            "hour"
        )


def _epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return 24 * F.unix_date(timestamp.cast("date")) + F.hour(timestamp)
