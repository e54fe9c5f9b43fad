"""Jobs over the stored image scan: transforms, validation and collection reports.

Two plan shapes recur:

* transforms (resize, grey, channel order) first keep one row per origin
  without shuffling pixels (:func:`pomona.operators.images.distinct_images`),
  then run one Arrow UDF per task;
* reports reduce every image to a few numbers in a narrow UDF first, remove
  repeated reads on those small rows, and aggregate with Spark's map-side
  partial aggregation, so a class holding a third of the images costs one
  partial row per task rather than one task holding the class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import images as im
from pomona.operators.image_facts import has_facts, image_facts
from pomona.session import broadcast_if_small, scratch_path, ship_package, write_and_reload
from pomona.tables import image_rows, load_table

TRANSFORM_COLUMNS = ["origin", "height", "width", "nChannels", "mode", "data"]


def _scan(spark, data_dir: str) -> DataFrame:
    ship_package(spark)
    return image_rows(spark, data_dir)


def _distinct_scan(spark, data_dir: str) -> DataFrame:
    return im.distinct_images(_scan(spark, data_dir))


# -- transforms ---------------------------------------------------------------

def flatten_image_job(spark, data_dir: str) -> DataFrame:
    """Every scanned row with the struct's six fields as columns, repeats included."""
    return im.flatten_image(load_table(spark, data_dir, "image_scan"))


FLATTEN_IMAGE_SQL = """
SELECT image.origin AS origin, image.height AS height, image.width AS width,
       image.nChannels AS nChannels, image."mode" AS "mode", image.data AS data
FROM image_scan
"""


def bgr_to_rgb_job(spark, data_dir: str) -> DataFrame:
    out = im.bgr_to_rgb(_distinct_scan(spark, data_dir))
    return out.select("origin", "height", "width", "nChannels", "data")


BGR_TO_RGB_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                     image.nChannels AS nc, image."mode" AS m, image.data AS data,
                     hex(image.data) AS hx,
                     image.height > 0 AND octet_length(image.data) = image.height * image.width * image.nChannels
                       AS ok
              FROM image_scan),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON ok AND i < h * w * nc),
o AS (SELECT origin, unhex(string_agg(lpad(to_hex(v), 2, '0'), '' ORDER BY
        CASE WHEN nc = 1 OR i % nc = 3 THEN i ELSE (i // nc) * nc + 2 - i % nc END)) AS data
      FROM bytes GROUP BY origin)
SELECT imgs.origin, h AS height, w AS width, nc AS nChannels, o.data
FROM imgs LEFT JOIN o USING (origin)
"""


def drop_alpha_job(spark, data_dir: str) -> DataFrame:
    return im.drop_alpha(_distinct_scan(spark, data_dir)).select(*TRANSFORM_COLUMNS)


DROP_ALPHA_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                     image.nChannels AS nc, image."mode" AS m, image.data AS data,
                     hex(image.data) AS hx,
                     image.height > 0 AND octet_length(image.data) = image.height * image.width * image.nChannels
                       AS ok
              FROM image_scan),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON ok AND i < h * w * nc),
o AS (SELECT origin, unhex(string_agg(lpad(to_hex(v), 2, '0'), '' ORDER BY i)) AS data
      FROM bytes WHERE nc = 4 AND i % 4 < 3 GROUP BY origin)
SELECT imgs.origin, h AS height, w AS width,
       CASE WHEN ok AND nc = 4 THEN 3 ELSE nc END AS nChannels,
       CASE WHEN ok AND nc = 4 THEN 16 ELSE m END AS "mode",
       CASE WHEN ok AND nc = 4 THEN o.data WHEN ok THEN imgs.data ELSE imgs.data END AS data
FROM imgs LEFT JOIN o USING (origin)
"""


def resize_images_job(spark, data_dir: str) -> DataFrame:
    return im.resize_images(_distinct_scan(spark, data_dir), 224, 224).select(*TRANSFORM_COLUMNS)


def to_grey_job(spark, data_dir: str) -> DataFrame:
    return im.to_grey(_distinct_scan(spark, data_dir)).select(*TRANSFORM_COLUMNS)


TO_GREY_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                     image.nChannels AS nc, image."mode" AS m, image.data AS data,
                     hex(image.data) AS hx,
                     image.height > 0 AND octet_length(image.data) = image.height * image.width * image.nChannels
                       AS ok
              FROM image_scan),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON ok AND i < h * w * nc),
px AS (SELECT origin, nc, i // nc AS p, sum(v) FILTER (WHERE i % nc < 3) AS s FROM bytes GROUP BY ALL),
g AS (SELECT origin, unhex(string_agg(lpad(to_hex(CASE WHEN nc = 1 THEN s ELSE s // 3 END), 2, '0'),
                                       '' ORDER BY p)) AS data FROM px GROUP BY origin)
SELECT imgs.origin, h AS height, w AS width, CASE WHEN ok THEN 1 ELSE nc END AS nChannels,
       CASE WHEN ok THEN 0 ELSE m END AS "mode", g.data
FROM imgs LEFT JOIN g USING (origin)
"""


def grey_thumbnails_job(spark, data_dir: str) -> DataFrame:
    return im.grey_then_resize(_distinct_scan(spark, data_dir), 224, 224).select(*TRANSFORM_COLUMNS)


def resize_then_grey_job(spark, data_dir: str) -> DataFrame:
    return im.resize_then_grey(_distinct_scan(spark, data_dir), 224, 224).select(*TRANSFORM_COLUMNS)


def pixel_array_job(spark, data_dir: str) -> DataFrame:
    return im.pixel_array(_distinct_scan(spark, data_dir)).select("origin", "height", "width", "pixels")


PIXEL_ARRAY_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                     image.nChannels AS nc, image."mode" AS m, image.data AS data,
                     hex(image.data) AS hx,
                     image.height > 0 AND octet_length(image.data) = image.height * image.width * image.nChannels
                       AS ok
              FROM image_scan),
a AS (SELECT origin, j,
             CAST('0x' || substr(hx, 2 * ((j // 3) * nc + CASE WHEN nc = 1 THEN 0 ELSE 2 - j % 3 END) + 1, 2)
                  AS INTEGER) AS v
      FROM imgs JOIN range(0, 1048576) r(j) ON ok AND j < h * w * 3),
l AS (SELECT origin, list(v ORDER BY j) AS pixels FROM a GROUP BY origin)
SELECT imgs.origin, h AS height, w AS width, l.pixels FROM imgs LEFT JOIN l USING (origin)
"""


def normalize_imagenet_job(spark, data_dir: str) -> DataFrame:
    return im.normalize(_distinct_scan(spark, data_dir)).select("origin", "normalized")


NORMALIZE_IMAGENET_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                     image.nChannels AS nc, image."mode" AS m, image.data AS data,
                     hex(image.data) AS hx,
                     image.height > 0 AND octet_length(image.data) = image.height * image.width * image.nChannels
                       AS ok
              FROM image_scan),
a AS (SELECT origin, j,
             CAST('0x' || substr(hx, 2 * ((j // 3) * nc + CASE WHEN nc = 1 THEN 0 ELSE j % 3 END) + 1, 2)
                  AS INTEGER) AS v
      FROM imgs JOIN range(0, 1048576) r(j) ON ok AND j < h * w * 3),
l AS (SELECT origin, list(CAST(v - [103.939, 116.779, 123.68][j % 3 + 1] AS FLOAT) ORDER BY j)
             AS normalized FROM a GROUP BY origin)
SELECT imgs.origin, l.normalized FROM imgs LEFT JOIN l USING (origin)
"""


# -- per-image facts ------------------------------------------------------------

def label_from_path(images: DataFrame) -> DataFrame:
    """(origin, raw_label, label) per distinct origin; only origins are shuffled."""
    return (images.select("origin").distinct()
            .select("origin", P.raw_label("origin").alias("raw_label"),
                    P.label("origin").alias("label")))


LABEL_FROM_PATH_SQL = """
SELECT DISTINCT image.origin AS origin,
       string_split(image.origin, '/')[-2] AS raw_label,
       url_decode(string_split(image.origin, '/')[-2]) AS label
FROM image_scan
"""


def label_from_path_job(spark, data_dir: str) -> DataFrame:
    """(origin, raw_label, label) per distinct origin; only origins are shuffled.

    Reads the tables stored in ``data_dir``.
    """
    return label_from_path(load_table(spark, data_dir, "image_scan").select("image.origin"))


def pixel_checksums(images: DataFrame) -> DataFrame:
    """(origin, length, byte_sum, weighted_sum); repeated reads removed after reduction.

    Accepts image rows or a facts table (:func:`pomona.operators.image_facts.image_facts`).
    """
    if has_facts(images):
        return images.select("origin", "length", "byte_sum", "weighted_sum")
    return im.pixel_checksums(images).dropDuplicates(["origin"])


def pixel_checksums_job(spark, data_dir: str) -> DataFrame:
    """(origin, length, byte_sum, weighted_sum); repeated reads removed after reduction.

    Reads the tables stored in ``data_dir``.
    """
    return pixel_checksums(_scan(spark, data_dir))


PIXEL_CHECKSUMS_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.nChannels AS nc, hex(image.data) AS hx,
                     octet_length(image.data) AS len FROM image_scan),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS BIGINT) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON i < len),
agg AS (SELECT origin, sum(v) AS s, sum((i + 1) * v) AS ws FROM bytes GROUP BY origin)
SELECT imgs.origin, CAST(len AS BIGINT) AS length, CAST(coalesce(s, 0) AS BIGINT) AS byte_sum,
       CAST(coalesce(ws, 0) AS BIGINT) AS weighted_sum
FROM imgs LEFT JOIN agg USING (origin)
"""


def invalid_reason() -> F.Column:
    """The first problem of an image row, or null when it is valid."""
    length_ok = F.octet_length("data") == F.col("height") * F.col("width") * F.col("nChannels")
    layout_ok = (F.struct("nChannels", "mode").isin(
        F.struct(F.lit(1), F.lit(0)), F.struct(F.lit(3), F.lit(16)), F.struct(F.lit(4), F.lit(24))))
    no_class = P.raw_label("origin").isin("Training", "Test")
    return (F.when(F.col("height") == -1, "undecodable")
            .when(~length_ok, "bad_length")
            .when(~layout_ok, "bad_mode")
            .when(no_class, "no_class_folder"))


def quarantine_images(images: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split image rows into a clean table and a quarantine table with a reason.

    Both are written as Parquet (replacing earlier output); the returned
    (origin, valid, reason) table reads them back.
    """
    checked = images.withColumn("reason", invalid_reason())
    checked = checked.withColumn("label", P.label("origin"))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).drop("data").write.mode("overwrite").parquet(quarantine_path)
    spark = images.sparkSession
    good = spark.read.parquet(clean_path).select(
        "origin", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(quarantine_path).select("origin", F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


INVALID_IMAGE_QUARANTINE_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS height, image.width AS width,
                     image.nChannels AS nc, image."mode" AS m, octet_length(image.data) AS len
              FROM image_scan),
r AS (SELECT origin, CASE
        WHEN height = -1 THEN 'undecodable'
        WHEN len <> height * width * nc THEN 'bad_length'
        WHEN NOT ((nc = 1 AND m = 0) OR (nc = 3 AND m = 16) OR (nc = 4 AND m = 24)) THEN 'bad_mode'
        WHEN string_split(origin, '/')[-2] IN ('Training', 'Test') THEN 'no_class_folder'
      END AS reason FROM imgs)
SELECT origin, reason IS NULL AS valid, reason FROM r
"""


def invalid_image_quarantine_job(spark, data_dir: str) -> DataFrame:
    """Split image rows into a clean table and a quarantine table with a reason.

    Reads the tables stored in ``data_dir``.
    """
    return quarantine_images(_distinct_scan(spark, data_dir),
                             scratch_path(spark, "clean_images"),
                             scratch_path(spark, "quarantined_images"))


# -- collection reports -----------------------------------------------------------

def _facts(images: DataFrame) -> DataFrame:
    """Small per-origin facts (no pixels), one row per origin."""
    length = (F.col("length") if "data" not in images.columns
              else F.octet_length("data").cast("long"))
    return (images.select("origin", "height", "width", "nChannels", "mode", length.alias("length"))
            .dropDuplicates(["origin"]))


def class_balance(images: DataFrame) -> DataFrame:
    """(split, label, images, share): decodable images per class and its share of the split."""
    per_class = (_facts(images).where(F.col("height") > 0)
                 .groupBy(P.split_of("origin").alias("split"), P.label("origin").alias("label"))
                 .agg(F.count("*").alias("images")))
    # One row per (split, class) here, so the per-split window is small.
    total = F.sum("images").over(Window.partitionBy("split"))
    return per_class.withColumn("share", F.col("images") / total)


CLASS_BALANCE_SQL = """
WITH o AS (SELECT DISTINCT image.origin AS origin FROM image_scan WHERE image.height > 0),
l AS (SELECT string_split(origin, '/') AS parts, origin FROM o),
c AS (SELECT parts[list_position(parts, 'fruit-shots') + 1] AS split,
             url_decode(parts[-2]) AS label, count(*) AS images
      FROM l GROUP BY ALL)
SELECT split, label, images, images / sum(images) OVER (PARTITION BY split) AS share FROM c
"""


def class_balance_job(spark, data_dir: str) -> DataFrame:
    """(split, label, images, share): decodable images per class and its share of the split.

    Reads the tables stored in ``data_dir``.
    """
    return class_balance(image_rows(spark, data_dir, pixel_work=False))


def image_shape_profile(images: DataFrame) -> DataFrame:
    """Counts and size ranges per stored (nChannels, mode), undecodable rows included."""
    f = _facts(images)
    return f.groupBy("nChannels", "mode").agg(
        F.count("*").alias("images"),
        F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.min("width").alias("min_width"), F.max("width").alias("max_width"),
        F.sum((F.col("height") == F.col("width")).cast("long")).alias("square"),
        F.avg(F.col("height") * F.col("width")).alias("mean_pixels"),
        F.sum("length").alias("total_bytes"))


IMAGE_SHAPE_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                  image.nChannels AS nChannels, image."mode" AS "mode",
                  octet_length(image.data) AS len FROM image_scan)
SELECT nChannels, "mode", count(*) AS images, min(h) AS min_height, max(h) AS max_height,
       min(w) AS min_width, max(w) AS max_width, CAST(sum(CAST(h = w AS BIGINT)) AS BIGINT) AS square,
       avg(h * w) AS mean_pixels, CAST(sum(len) AS BIGINT) AS total_bytes
FROM f GROUP BY nChannels, "mode"
"""


def image_shape_profile_job(spark, data_dir: str) -> DataFrame:
    """Counts and size ranges per stored (nChannels, mode), undecodable rows included.

    Reads the tables stored in ``data_dir``.
    """
    return image_shape_profile(image_rows(spark, data_dir, pixel_work=False))


def _colour_sums(images: DataFrame) -> DataFrame:
    if has_facts(images):
        return images.where(F.col("pixels").isNotNull())
    sums = im.channel_sums(images.select("origin", "height", "width", "nChannels", "data"))
    return sums.where(F.col("pixels").isNotNull()).dropDuplicates(["origin"])


def _dec(c: str) -> F.Column:
    return F.col(c).cast("decimal(38,0)")


def channel_means_by_class(images: DataFrame) -> DataFrame:
    """Pixel-weighted mean B, G, R per class over its colour images."""
    s = _colour_sums(images).withColumn("label", P.label("origin"))
    agg = s.groupBy("label").agg(
        F.count("*").alias("images"), F.sum("pixels").alias("pixels"),
        F.sum(_dec("sum_b")).alias("b"), F.sum(_dec("sum_g")).alias("g"),
        F.sum(_dec("sum_r")).alias("r"))
    return agg.select("label", "images", "pixels",
                      *[(F.col(c).cast("double") / F.col("pixels")).alias(f"mean_{c}")
                        for c in ("b", "g", "r")])


def channel_means_by_class_job(spark, data_dir: str) -> DataFrame:
    """Pixel-weighted mean B, G, R per class over its colour images.

    Reads the tables stored in ``data_dir``.
    """
    return channel_means_by_class(_scan(spark, data_dir))


CHANNEL_MEANS_BY_CLASS_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height * image.width AS px,
                     image.nChannels AS nc, hex(image.data) AS hx, octet_length(image.data) AS len
              FROM image_scan WHERE image.nChannels IN (3, 4) AND image.height > 0),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS BIGINT) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON i < len),
per AS (SELECT origin, sum(v) FILTER (WHERE i % nc = 0) AS b, sum(v) FILTER (WHERE i % nc = 1) AS g,
               sum(v) FILTER (WHERE i % nc = 2) AS r FROM bytes GROUP BY origin)
SELECT url_decode(string_split(origin, '/')[-2]) AS label, count(*) AS images,
       CAST(sum(px) AS BIGINT) AS pixels, sum(b) / sum(px) AS mean_b, sum(g) / sum(px) AS mean_g,
       sum(r) / sum(px) AS mean_r
FROM imgs JOIN per USING (origin) GROUP BY 1
"""


def dataset_channel_stats(images: DataFrame) -> DataFrame:
    """Per channel B, G, R: pixel count, mean and population standard deviation."""
    s = _colour_sums(images)
    agg = s.agg(F.sum("pixels").alias("n"),
                *[F.sum(_dec(f"sum_{c}")).alias(f"s_{c}") for c in "bgr"],
                *[F.sum(_dec(f"sq_{c}")).alias(f"q_{c}") for c in "bgr"])
    rows = []
    for c in "bgr":
        n = F.col("n").cast("double")
        mean = F.col(f"s_{c}").cast("double") / n
        # n*q - s^2 is exact in decimal; the variance is (n*q - s^2) / n^2.
        var = (F.col("n").cast("decimal(38,0)") * F.col(f"q_{c}") - F.col(f"s_{c}") * F.col(f"s_{c}"))
        rows.append(F.struct(F.lit(c.upper()).alias("channel"), F.col("n").alias("pixels"),
                             mean.alias("mean"),
                             F.sqrt(var.cast("double") / (n * n)).alias("std")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dataset_channel_stats_job(spark, data_dir: str) -> DataFrame:
    """Per channel B, G, R: pixel count, mean and population standard deviation.

    Reads the tables stored in ``data_dir``.
    """
    return dataset_channel_stats(_scan(spark, data_dir))


DATASET_CHANNEL_STATS_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.nChannels AS nc, hex(image.data) AS hx,
                     octet_length(image.data) AS len
              FROM image_scan WHERE image.nChannels IN (3, 4) AND image.height > 0),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS BIGINT) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON i < len)
SELECT ['B', 'G', 'R'][i % nc + 1] AS channel, count(*) AS pixels, avg(v) AS mean,
       stddev_pop(v) AS std
FROM bytes WHERE i % nc < 3 GROUP BY 1
"""


def grey_histogram_by_class(images: DataFrame) -> DataFrame:
    """(label, grey, pixels): grey-level counts per class over all decodable pixels."""
    if has_facts(images):
        h = images.where(F.col("height") > 0).select("origin", "grey_counts")
    else:
        h = (im.grey_histogram(images.where(F.col("height") > 0)
                               .select("origin", "height", "width", "nChannels", "data"))
             .select("origin", "grey_counts").dropDuplicates(["origin"]))
    return (h.select(P.label("origin").alias("label"),
                     F.posexplode("grey_counts").alias("grey", "n"))
            .where(F.col("n") > 0)
            .groupBy("label", F.col("grey").cast("int").alias("grey"))
            .agg(F.sum("n").alias("pixels")))


def grey_histogram_by_class_job(spark, data_dir: str) -> DataFrame:
    """(label, grey, pixels): grey-level counts per class over all decodable pixels.

    Reads the tables stored in ``data_dir``.
    """
    return grey_histogram_by_class(_scan(spark, data_dir))


GREY_HISTOGRAM_BY_CLASS_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.nChannels AS nc, hex(image.data) AS hx,
                     octet_length(image.data) AS len FROM image_scan WHERE image.height > 0),
bytes AS (SELECT origin, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS BIGINT) AS v
           FROM imgs JOIN range(0, 1048576) r(i) ON i < len),
px AS (SELECT origin, nc, i // nc AS p, sum(v) FILTER (WHERE i % nc < 3) AS s FROM bytes GROUP BY ALL),
grey AS (SELECT origin, CAST(CASE WHEN nc = 1 THEN s ELSE s // 3 END AS INTEGER) AS grey FROM px)
SELECT url_decode(string_split(origin, '/')[-2]) AS label, grey, count(*) AS pixels
FROM grey GROUP BY 1, 2
"""


def stratified_preview(images: DataFrame, n: int = 3) -> DataFrame:
    """The n smallest origins of each class (by code point), with height and width.

    ``row_number() <= n`` lets Spark keep only n rows per class in each task
    before the shuffle, so a large class never reaches one task whole.
    """
    f = (images.where(F.col("height") > 0).select("origin", "height", "width")
         .dropDuplicates(["origin"]).withColumn("label", P.label("origin")))
    w = Window.partitionBy("label").orderBy("origin")
    return (f.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("label", F.col("rank").cast("int"), "origin", "height", "width"))


STRATIFIED_PREVIEW_SQL = """
WITH f AS (SELECT DISTINCT image.origin AS origin, image.height AS height, image.width AS width
           FROM image_scan WHERE image.height > 0),
r AS (SELECT url_decode(string_split(origin, '/')[-2]) AS label, origin, height, width,
             row_number() OVER (PARTITION BY url_decode(string_split(origin, '/')[-2])
                                ORDER BY origin) AS rank FROM f)
SELECT label, CAST(rank AS INTEGER) AS rank, origin, height, width FROM r WHERE rank <= 3
"""


def stratified_preview_job(spark, data_dir: str) -> DataFrame:
    """The n smallest origins of each class (by code point), with height and width.

    Reads the tables stored in ``data_dir``.
    """
    rows = image_rows(spark, data_dir, pixel_work=False).select("origin", "height", "width")
    return stratified_preview(rows, 3)


def label_index(origins: DataFrame) -> DataFrame:
    """(label, class_index, images): labels numbered from 0 in code-point order."""
    per_label = (origins.select("origin").distinct()
                 .select(P.label("origin").alias("label")).where(F.col("label").isNotNull())
                 .groupBy("label").agg(F.count("*").alias("images")))
    # One row per label, so a single ordered window is small.
    idx = F.row_number().over(Window.orderBy("label")) - 1
    return per_label.select("label", idx.cast("int").alias("class_index"), "images")


LABEL_INDEX_SQL = """
WITH l AS (SELECT url_decode(string_split(origin, '/')[-2]) AS label, count(*) AS images
           FROM (SELECT DISTINCT image.origin AS origin FROM image_scan)
           WHERE string_split(origin, '/')[-2] IS NOT NULL GROUP BY 1)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index, images FROM l
"""


def label_index_job(spark, data_dir: str) -> DataFrame:
    """(label, class_index, images): labels numbered from 0 in code-point order.

    Reads the tables stored in ``data_dir``.
    """
    return label_index(load_table(spark, data_dir, "image_scan").select("image.origin"))


def approx_distinct_images(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(label, images, distinct_estimate): HyperLogLog++ estimate of distinct contents.

    Repeated reads are folded into one small row per origin first, so only one
    sketch per label and task is shuffled.
    """
    contents = (images.where(F.col("height") > 0)
                .select("origin", im.content_key().alias("content"))
                .groupBy("origin").agg(F.collect_set("content").alias("contents"))
                .select("origin", F.posexplode_outer("contents").alias("pos", "content")))
    first = F.col("origin").isNotNull() & (F.coalesce("pos", F.lit(0)) == 0)
    return contents.groupBy(P.label("origin").alias("label")).agg(
        F.count_if(first).alias("images"),
        F.approx_count_distinct("content", rsd).alias("distinct_estimate"))


def approx_distinct_images_job(spark, data_dir: str) -> DataFrame:
    """(label, images, distinct_estimate): HyperLogLog++ estimate of distinct contents.

    Reads the tables stored in ``data_dir``.
    """
    return approx_distinct_images(_scan(spark, data_dir))


def dataset_shape(spark, data_dir: str,
                  names=("image_scan", "object_listing", "local_files", "transfer_log",
                         "digit_samples")) -> DataFrame:
    """(table_name, rows, distinct_rows, columns) per stored table.

    Distinct rows are counted on a 128-bit digest of each row (two seeded
    64-bit xxHash values computed on the columns as stored), so only 16-byte
    digests are shuffled, not the rows themselves.
    """
    parts = []
    for name in names:
        t = load_table(spark, data_dir, name)
        cols = [F.col(c) for c in t.columns]
        digest = F.struct(F.xxhash64(*cols), F.xxhash64(F.lit(0x9E3779B9), *cols))
        parts.append(t.agg(F.count("*").alias("rows"),
                           F.countDistinct(digest).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             F.lit(len(t.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_SHAPE_SQL = """
SELECT 'image_scan' AS table_name, (SELECT count(*) FROM image_scan) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM image_scan)) AS distinct_rows, 1 AS columns
UNION ALL SELECT 'object_listing', (SELECT count(*) FROM object_listing),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM object_listing)), 6
UNION ALL SELECT 'local_files', (SELECT count(*) FROM local_files),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM local_files)), 6
UNION ALL SELECT 'transfer_log', (SELECT count(*) FROM transfer_log),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer_log)), 9
UNION ALL SELECT 'digit_samples', (SELECT count(*) FROM digit_samples),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM digit_samples)), 4
"""


def dataset_shape_job(spark, data_dir: str) -> DataFrame:
    """(table_name, rows, distinct_rows, columns) per stored table.

    Reads the tables stored in ``data_dir``.
    """
    return dataset_shape(spark, data_dir)


# -- duplicates ----------------------------------------------------------------------

def _content_facts(images: DataFrame) -> DataFrame:
    """(origin, label, split, content) per distinct decodable origin; no pixels shuffled.

    The small table is written once, because the callers read it twice and
    hashing every image's pixels again would cost a second pass over them.
    """
    content = F.col("content") if has_facts(images) else im.content_key()
    facts = (images.where(F.col("height") > 0)
             .select("origin", content.alias("content"))
             .dropDuplicates(["origin"])
             .withColumn("label", P.label("origin"))
             .withColumn("split", P.split_of("origin")))
    return write_and_reload(facts, "content_facts")


def exact_duplicates(images: DataFrame) -> DataFrame:
    """(origin, group_key, group_size) for origins sharing byte-identical content."""
    facts = _content_facts(images)
    groups = (facts.groupBy("content")
              .agg(F.count("*").alias("group_size"), F.min("origin").alias("group_key"),
                   F.countDistinct("label").alias("labels"))
              .where(F.col("group_size") >= 2))
    return facts.join(broadcast_if_small(groups), "content")


def exact_duplicate_images_job(spark, data_dir: str) -> DataFrame:
    """(origin, group_key, group_size) for origins sharing byte-identical content.

    Reads the tables stored in ``data_dir``.
    """
    return exact_duplicates(_scan(spark, data_dir)).select("origin", "group_key", "group_size")


EXACT_DUPLICATE_IMAGES_SQL = """
WITH f AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                  image.nChannels AS nc, md5(image.data) AS m,
                  url_decode(string_split(image.origin, '/')[-2]) AS label,
                  string_split(image.origin, '/')[list_position(string_split(image.origin, '/'), 'fruit-shots') + 1] AS split
           FROM image_scan WHERE image.height > 0),
g AS (SELECT h, w, nc, m, count(*) AS group_size, min(origin) AS group_key
      FROM f GROUP BY ALL HAVING count(*) >= 2)
SELECT f.origin, g.group_key, g.group_size FROM f JOIN g USING (h, w, nc, m)
"""


def label_conflicts_job(spark, data_dir: str) -> DataFrame:
    """(origin, group_key, group_size) for origins sharing byte-identical content.

    Reads the tables stored in ``data_dir``.
    """
    d = exact_duplicates(_scan(spark, data_dir))
    return d.where(F.col("labels") >= 2).select("origin", "label", "group_key", "labels")


LABEL_CONFLICTS_SQL = """
WITH f AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                  image.nChannels AS nc, md5(image.data) AS m,
                  url_decode(string_split(image.origin, '/')[-2]) AS label,
                  string_split(image.origin, '/')[list_position(string_split(image.origin, '/'), 'fruit-shots') + 1] AS split
           FROM image_scan WHERE image.height > 0),
g AS (SELECT h, w, nc, m, min(origin) AS group_key, count(DISTINCT label) AS labels
      FROM f GROUP BY ALL HAVING count(*) >= 2 AND count(DISTINCT label) >= 2)
SELECT f.origin, f.label, g.group_key, g.labels FROM f JOIN g USING (h, w, nc, m)
"""


def train_test_leakage(images: DataFrame) -> DataFrame:
    """Test origins whose content also appears among training origins."""
    facts = _content_facts(images)
    train = (facts.where(F.col("split") == "Training")
             .groupBy("content").agg(F.count("*").alias("train_matches"),
                                     F.collect_set("label").alias("train_labels")))
    test = facts.where(F.col("split") == "Test")
    return (test.join(train, "content")
            .select("origin", "label", "train_matches",
                    F.array_contains("train_labels", F.col("label")).alias("same_label")))


def train_test_leakage_job(spark, data_dir: str) -> DataFrame:
    """Test origins whose content also appears among training origins.

    Reads the tables stored in ``data_dir``.
    """
    return train_test_leakage(_scan(spark, data_dir))


TRAIN_TEST_LEAKAGE_SQL = """
WITH f AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                  image.nChannels AS nc, md5(image.data) AS m,
                  url_decode(string_split(image.origin, '/')[-2]) AS label,
                  string_split(image.origin, '/')[list_position(string_split(image.origin, '/'), 'fruit-shots') + 1] AS split
           FROM image_scan WHERE image.height > 0),
t AS (SELECT h, w, nc, m, count(*) AS train_matches, list(DISTINCT label) AS labels
      FROM f WHERE split = 'Training' GROUP BY ALL)
SELECT f.origin, f.label, t.train_matches, list_contains(t.labels, f.label) AS same_label
FROM f JOIN t USING (h, w, nc, m) WHERE f.split = 'Test'
"""


def near_duplicates(images: DataFrame, radius: int = 4) -> DataFrame:
    """(origin_a, origin_b, hamming) for image pairs whose average hashes are close.

    Exact within the radius by the pigeonhole rule: split the 64-bit hash into
    radius + 1 bands; two hashes at Hamming distance <= radius agree on at
    least one band. Candidates are joined on (band, value) among distinct
    hashes only, verified, and expanded back to origins.
    """
    if has_facts(images):
        hashed = images.where(F.col("height") > 0).select("origin", "ahash")
    else:
        hashed = write_and_reload(
            im.average_hash(images.where(F.col("height") > 0)
                            .select("origin", "height", "width", "nChannels", "data"))
            .select("origin", "ahash").dropDuplicates(["origin"]), "average_hashes")
    hashes = hashed.select("ahash").distinct()
    bands = radius + 1
    bounds = [(64 * b) // bands for b in range(bands + 1)]
    band_rows = F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.shiftrightunsigned(F.shiftleft("ahash", 64 - bounds[b + 1]),
                                      64 - (bounds[b + 1] - bounds[b])).alias("value"))
        for b in range(bands)]))
    banded = hashes.select("ahash", band_rows.alias("b")).select("ahash", "b.band", "b.value")
    left = banded.withColumnRenamed("ahash", "h1")
    right = banded.withColumnRenamed("ahash", "h2")
    distance = F.bit_count(F.col("h1").bitwiseXOR(F.col("h2")))
    pairs = (left.join(right, ["band", "value"]).where(F.col("h1") <= F.col("h2"))
             .select("h1", "h2").distinct()
             .withColumn("hamming", distance.cast("int")).where(F.col("hamming") <= radius))
    a = hashed.select(F.col("origin").alias("oa"), F.col("ahash").alias("h1"))
    b = hashed.select(F.col("origin").alias("ob"), F.col("ahash").alias("h2"))
    swap = F.col("oa") > F.col("ob")
    # Every origin has one hash, so only pairs of equal hashes meet twice.
    return (pairs.join(a, "h1").join(b, "h2").where((F.col("h1") != F.col("h2")) | (F.col("oa") < F.col("ob")))
            .select(F.when(swap, F.col("ob")).otherwise(F.col("oa")).alias("origin_a"),
                    F.when(swap, F.col("oa")).otherwise(F.col("ob")).alias("origin_b"),
                    "hamming"))


def near_duplicate_images_job(spark, data_dir: str) -> DataFrame:
    """(origin_a, origin_b, hamming) for image pairs whose average hashes are close.

    Reads the tables stored in ``data_dir``.
    """
    return near_duplicates(_scan(spark, data_dir), 4)


def label_case_collisions(origins: DataFrame) -> DataFrame:
    """(label, folded, variants, images): labels equal after case folding and
    white-space collapsing, one row per spelling, with the number of spellings.
    """
    labels = (origins.select("origin").distinct()
              .select(P.label("origin").alias("label")).where(F.col("label").isNotNull())
              .groupBy("label").agg(F.count("*").alias("images"))
              .withColumn("folded", F.lower(F.trim(F.regexp_replace("label", r"\s+", " ")))))
    # One row per label spelling, so the per-folded-name window is small.
    variants = F.count("*").over(Window.partitionBy("folded"))
    return (labels.withColumn("variants", variants).where(F.col("variants") > 1)
            .select("label", "folded", "variants", "images"))


LABEL_CASE_COLLISIONS_SQL = """
WITH l AS (SELECT url_decode(string_split(origin, '/')[-2]) AS label, count(*) AS images
           FROM (SELECT DISTINCT image.origin AS origin FROM image_scan)
           WHERE string_split(origin, '/')[-2] IS NOT NULL GROUP BY 1),
f AS (SELECT label, lower(trim(regexp_replace(label, '\\s+', ' ', 'g'))) AS folded, images FROM l)
SELECT label, folded, count(*) OVER (PARTITION BY folded) AS variants, images FROM f
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""


def label_case_collisions_job(spark, data_dir: str) -> DataFrame:
    """(label, folded, variants, images): labels equal after case folding and.

    Reads the tables stored in ``data_dir``.
    """
    return label_case_collisions(load_table(spark, data_dir, "image_scan").select("image.origin"))


def image_facts_job(spark, data_dir: str) -> DataFrame:
    """Every per-image statistic of the reports from one pass over the pixels, written once.

    Reads the tables stored in ``data_dir``.
    """
    return write_and_reload(image_facts(_scan(spark, data_dir)), "image_facts")
