"""Reading image files with Spark's ``image`` source.

The source decodes PNG, JPEG, BMP and GIF files inside tasks into rows of
``image struct<origin, height, width, nChannels, mode, data>``; colour comes
out as B, G, R(, A) bytes. Undecodable files give -1 fields and empty data
(or no row with ``drop_invalid``); zero-byte files and names starting with
'_' or '.' are skipped by the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NO_PLACES = "spark.sql.sources.ignoreDataLocality"


def read_images(spark: SparkSession, root: str, recursive: bool = True,
                name_glob: str | None = None, drop_invalid: bool = False) -> DataFrame:
    """Image rows (origin, height, width, nChannels, mode, data) for files under ``root``.

    ``root`` may be a file, a folder or a glob, on any store Hadoop can reach
    (``file:``, ``hdfs:``, ``s3a:``). With ``recursive`` every sub-folder is
    read; ``name_glob`` filters file names (for example ``*.png``). The driver
    receives each file's name and size, but not the places of its blocks, which
    take more room than these.
    """
    reader = (spark.read.format("image").option("dropInvalid", str(drop_invalid).lower())
              .option("recursiveFileLookup", str(recursive).lower()))
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    before = spark.conf.get(_NO_PLACES)
    spark.conf.set(_NO_PLACES, "true")
    try:
        return reader.load(root).select("image.*")  # the files are listed here
    finally:
        spark.conf.set(_NO_PLACES, before)


def image_summary(images: DataFrame) -> DataFrame:
    """(origin, height, width, nChannels, mode, length): the decoded fields without pixels."""
    return images.select("origin", "height", "width", "nChannels", "mode",
                         F.octet_length("data").alias("length"))


def read_one_image(spark: SparkSession, uri: str) -> DataFrame:
    """The decoded fields of a single image file (one row, invalid files included)."""
    return image_summary(read_images(spark, uri, recursive=False))
