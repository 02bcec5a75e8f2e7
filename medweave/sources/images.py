"""Read and decode image files directly from storage with Spark's image source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.generic import map_from_dict
from medweave.operators.pixels import CHANNELS_BY_MODE, select_channels
from medweave.sources.file_sources import (
    is_skipped_by_spark,
    packing_files,
    read_source,
)
from medweave.sources.files import UNFINISHED, read_files, write_files
from medweave.sources.listing import list_files
from medweave.sources.scratch import materialize, temporary_folder

# Spark decodes to BGR(A); these are the indices of the red, green, blue and alpha channels, by channel count.
_RGB_ORDER = {3: [2, 1, 0], 4: [2, 1, 0, 3]}


def _hex_encode_path(path: Column) -> Column:
    """Hex-encode a path, splitting it into nested folders to stay within file name length limits."""
    return F.concat(
        F.regexp_replace(F.hex(path), "(.{200})(?=.)", "$1/"), F.lit(".image")
    )


def _hex_decode_path(encoded_path: Column) -> Column:
    return F.unhex(F.regexp_replace(encoded_path, "[^0-9A-F]", "")).cast("string")


def _decode_images(spark: SparkSession, folder: str) -> DataFrame:
    num_channels = F.col("image.nChannels")
    mode_by_channels = map_from_dict(
        {count: mode for mode, count in CHANNELS_BY_MODE.items()}
    )
    images = read_source(spark, "image", folder).filter(
        ~F.col("file_path").endswith(UNFINISHED)
    )
    return images.filter(num_channels > 0).select(
        "file_path",
        mode_by_channels[num_channels].alias("pixel_mode"),
        "image.height",
        "image.width",
        select_channels(F.col("image.data"), num_channels, _RGB_ORDER).alias("pixels"),
    )


def scan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as a ``(file_path, pixel_mode, height, width, pixels)`` row.

    Pixels are row-major with channels interleaved as R, G, B, A. Palette images are expanded to RGB. Empty, unreadable
    and non-image files are null except for their path, and a missing folder yields no rows. Only files that the image
    source skips by name are copied, to temporary names that it accepts.
    """
    files = list_files(spark, folder)
    file_path = F.col("file_path")
    listing = files.select("file_path")
    skipped = listing.filter(is_skipped_by_spark(file_path))
    with temporary_folder(spark) as staging_dir, packing_files(files):
        images = _decode_images(spark, folder)
        if not skipped.isEmpty():
            write_files(
                read_files(skipped, folder).withColumn(
                    "file_path", _hex_encode_path(file_path)
                ),
                staging_dir,
            )
            images = images.union(
                _decode_images(spark, staging_dir).withColumn(
                    "file_path", _hex_decode_path(file_path)
                )
            )
        images = materialize(images)
    return images.unionByName(
        listing.join(images, "file_path", "left_anti"), allowMissingColumns=True
    )
