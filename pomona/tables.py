"""Loading the stored input tables of an image-collection workload.

A data folder holds one Parquet table per name:

* ``image_scan``: rows as Spark's ``image`` source returns them, one struct
  column ``image`` (origin, height, width, nChannels, mode, data);
* ``object_listing``: a paged listing of the bucket (key, size, last_modified,
  etag, storage_class, bucket);
* ``local_files``: a walk of a local tree (path, rel_key, size, mtime, is_dir, md5);
* ``transfer_log``: one row per attempt to copy one object;
* ``digit_samples``: 28x28 grey digit images with a label and a split;
* ``embeddings``: feature vectors with a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def image_rows(spark: SparkSession, data_dir: str, pixel_work: bool = True) -> DataFrame:
    """The stored image scan with the struct's six fields as top-level columns.

    With ``pixel_work`` the scan is spread over the cores when the file has
    fewer row groups than there are cores, since Python pixel kernels follow.
    """
    from pomona.session import spread

    scan = load_table(spark, data_dir, "image_scan")
    return (spread(scan) if pixel_work else scan).select("image.*")
