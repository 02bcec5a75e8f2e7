"""Operators for 8-bit, channel-interleaved rasters: ``(file_path, pixel_mode, height, width, pixels)``."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medweave.functions.generic import map_from_dict
from medweave.functions.text import sha256

CHANNELS_BY_MODE = {"L": 1, "RGB": 3, "RGBA": 4}

_INTENSITY_LEVELS = np.arange(256)
_PROFILE_TYPE = pa.list_(
    pa.struct(
        {
            "channel": pa.string(),
            "min_value": pa.int32(),
            "max_value": pa.int32(),
            "mean_value": pa.float64(),
            "median_value": pa.int32(),
            "stddev_value": pa.float64(),
            "clipped": pa.int64(),
        }
    )
)


def is_valid_raster() -> Column:
    """Check that a raster is grayscale, RGB or RGBA and that its byte length matches its dimensions."""
    num_channels = map_from_dict(CHANNELS_BY_MODE)[F.col("pixel_mode")]
    height, width = F.col("height"), F.col("width")
    expected_bytes = F.try_multiply(height.cast("long") * width, num_channels)
    return F.coalesce(
        (height > 0) & (width > 0) & (F.length("pixels") == expected_bytes),
        F.lit(False),
    )


def build_decoding_report(images: DataFrame) -> DataFrame:
    """Report whether each scanned file was ``decoded``, with its mode, dimensions and pixel SHA-256."""
    pixels = F.col("pixels")
    return images.select(
        "file_path",
        pixels.isNotNull().alias("decoded"),
        "pixel_mode",
        "height",
        "width",
        sha256(pixels).alias("pixel_sha256"),
    )


def _to_pixel_matrix(pixels: pa.BinaryScalar, num_channels: int) -> np.ndarray:
    return np.frombuffer(pixels.as_buffer(), np.uint8).reshape(-1, num_channels)


def select_channels(
    pixels: Column, num_channels: Column, indices_by_count: Mapping[int, Sequence[int]]
) -> Column:
    """Select and reorder channels using the ``indices_by_count`` entry for each raster's channel count.

    Rasters with any other channel count are returned unchanged and are not serialized to Python.
    """

    @F.arrow_udf("binary")
    def select_channels_udf(rasters: pa.Array, channel_counts: pa.Array) -> pa.Array:
        selected = (
            (
                _to_pixel_matrix(raster, count)[:, indices_by_count[count]].tobytes()
                if raster.is_valid
                else None
            )
            for raster, count in zip(rasters, channel_counts.to_pylist())
        )
        return pa.array(selected, pa.binary())

    return F.coalesce(
        select_channels_udf(
            F.when(num_channels.isin(*indices_by_count), pixels), num_channels
        ),
        pixels,
    )


def normalize_pixels(images: DataFrame) -> DataFrame:
    """Return the DICOM pixel attributes and ``pixel_data`` per ``file_path``, all null for invalid rasters.

    Grayscale is labeled MONOCHROME1 without being inverted. Alpha is dropped without blending.
    """
    valid_mode = F.when(is_valid_raster(), F.col("pixel_mode"))
    is_grayscale = F.col("pixel_mode") == "L"
    attributes = {
        "photometric_interpretation": F.when(is_grayscale, "MONOCHROME1").otherwise(
            "RGB"
        ),
        "samples_per_pixel": F.when(is_grayscale, 1).otherwise(3),
        "planar_configuration": F.when(~is_grayscale, 0),
        "pixel_rows": F.col("height"),
        "pixel_columns": F.col("width"),
        "bits_allocated": 8,
        "bits_stored": 8,
        "high_bit": 7,
        "pixel_representation": 0,
        "pixel_data": select_channels(
            F.col("pixels"), F.when(valid_mode == "RGBA", 4), {4: [0, 1, 2]}
        ),
    }
    return images.withColumn("usable", is_valid_raster()).select(
        "file_path",
        *(
            F.when(F.col("usable"), value).alias(name)
            for name, value in attributes.items()
        )
    )


def _compute_channel_profile(channel: str, values: np.ndarray) -> dict:
    histogram = np.bincount(values, minlength=len(_INTENSITY_LEVELS))
    mean = histogram @ _INTENSITY_LEVELS / len(values)
    return {
        "channel": channel,
        "min_value": values.min(),
        "max_value": values.max(),
        "mean_value": mean,
        "median_value": np.searchsorted(histogram.cumsum(), (len(values) + 1) // 2),
        "stddev_value": np.sqrt(
            histogram @ (_INTENSITY_LEVELS - mean) ** 2 / len(values)
        ),
        "clipped": histogram[0] + histogram[-1],
    }


def compute_intensity_profiles(images: DataFrame) -> DataFrame:
    """Compute intensity statistics per valid raster and color channel; ``clipped`` counts values of 0 or 255.

    Each raster is aggregated in a UDF, which avoids a shuffle and avoids exploding pixels into rows.
    """

    @F.arrow_udf(from_arrow_type(_PROFILE_TYPE))
    def profile_udf(rasters: pa.Array, modes: pa.Array) -> pa.Array:
        profiles = (
            list(
                map(
                    _compute_channel_profile,
                    mode.removesuffix("A"),
                    _to_pixel_matrix(raster, CHANNELS_BY_MODE[mode]).T,
                )
            )
            for raster, mode in zip(rasters, modes.to_pylist())
        )
        return pa.array(profiles, _PROFILE_TYPE)

    return images.where(is_valid_raster()).select(
        "file_path", F.inline(profile_udf("pixels", "pixel_mode"))
    )
