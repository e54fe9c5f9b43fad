"""Jobs over a bucket listing and a local tree walk: cleaning, inventory, sync plans.

A raw listing repeats rows when a page is retried, so every job first keeps
one row per key. That is an aggregation with map-side partial combine
(``max`` of a struct ordered by last_modified then size), never a window,
so a hot prefix does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.tables import image_rows, load_table


def clean_listing(listing: DataFrame) -> DataFrame:
    """One row per key: the latest last_modified wins, then the larger size.

    Columns: key, is_dir, size, last_modified, etag (quotes removed), storage_class.
    """
    best = F.max(F.struct("last_modified", "size", "etag", "storage_class")).alias("b")
    return (listing.groupBy("key").agg(best)
            .select("key", P.is_folder_key("key").alias("is_dir"), "b.size", "b.last_modified",
                    P.strip_quotes("b.etag").alias("etag"), "b.storage_class"))


LISTING_DEDUP_SQL = """
SELECT key, ends_with(key, '/') AS is_dir, arg_max_null(size, (last_modified, size)) AS size,
       max(last_modified) AS last_modified,
       regexp_replace(arg_max_null(etag, (last_modified, size)), '^"(.*)"$', '\\1') AS etag,
       arg_max_null(storage_class, (last_modified, size)) AS storage_class
FROM object_listing GROUP BY key
"""


def listing_dedup_job(spark, data_dir: str) -> DataFrame:
    """One row per key: the latest last_modified wins, then the larger size.

    Reads the tables stored in ``data_dir``.
    """
    return clean_listing(load_table(spark, data_dir, "object_listing"))


def listed_files(listing: DataFrame) -> DataFrame:
    """Cleaned listing rows that are files (keys not ending in '/')."""
    return clean_listing(listing).where(~F.col("is_dir"))


def filter_files(listing: DataFrame, pattern: str = ".jpg") -> DataFrame:
    """(key, size) of files whose name (last '/' segment) contains ``pattern``, case-sensitively."""
    files = listed_files(listing)
    return files.where(F.instr(P.file_name("key"), pattern) > 0).select("key", "size")


FILTER_FILES_SQL = """
SELECT key, arg_max_null(size, (last_modified, size)) AS size FROM object_listing
WHERE NOT ends_with(key, '/') AND contains(split_part(key, '/', -1), '.jpg')
GROUP BY key
"""


def filter_files_job(spark, data_dir: str) -> DataFrame:
    """(key, size) of files whose name (last '/' segment) contains ``pattern``, case-sensitively.

    Reads the tables stored in ``data_dir``.
    """
    return filter_files(load_table(spark, data_dir, "object_listing"), ".jpg")


def folder_inventory(listing: DataFrame) -> DataFrame:
    """Per folder holding files directly: files, bytes, zero_byte_files, newest."""
    files = listed_files(listing).withColumn("folder", P.parent_folder("key"))
    return files.groupBy("folder").agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"),
        F.sum((F.col("size") == 0).cast("long")).alias("zero_byte_files"),
        F.max("last_modified").alias("newest"))


FOLDER_INVENTORY_SQL = """
WITH f AS (SELECT key, arg_max_null(size, (last_modified, size)) AS size, max(last_modified) AS lm
           FROM object_listing WHERE NOT ends_with(key, '/') GROUP BY key)
SELECT CASE WHEN strpos(key, '/') = 0 THEN ''
            ELSE left(key, length(key) - length(split_part(key, '/', -1)) - 1) END AS folder,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes,
       CAST(sum(CAST(size = 0 AS BIGINT)) AS BIGINT) AS zero_byte_files,
       max(lm) AS newest
FROM f GROUP BY 1
"""


def folder_inventory_job(spark, data_dir: str) -> DataFrame:
    """Per folder holding files directly: files, bytes, zero_byte_files, newest.

    Reads the tables stored in ``data_dir``.
    """
    return folder_inventory(load_table(spark, data_dir, "object_listing"))


def unsafe_key_reason(key="key") -> F.Column:
    """Why a key would escape or break a target folder, or null when it is safe."""
    k = F.col(key) if isinstance(key, str) else key
    segments = F.split(k, "/")
    return (F.when(F.array_contains(segments, ".."), "parent")
            .when(k.startswith("/"), "absolute")
            .when(k.contains("//"), "empty_segment")
            .when(F.array_contains(segments, "."), "dot_segment"))


def unsafe_keys(listing: DataFrame) -> DataFrame:
    """(key, reason) for each distinct key with a path problem."""
    return (listing.select("key").distinct()
            .select("key", unsafe_key_reason("key").alias("reason"))
            .where(F.col("reason").isNotNull()))


UNSAFE_KEYS_SQL = """
WITH k AS (SELECT DISTINCT key FROM object_listing),
r AS (SELECT key, CASE
        WHEN list_contains(string_split(key, '/'), '..') THEN 'parent'
        WHEN starts_with(key, '/') THEN 'absolute'
        WHEN contains(key, '//') THEN 'empty_segment'
        WHEN list_contains(string_split(key, '/'), '.') THEN 'dot_segment' END AS reason FROM k)
SELECT key, reason FROM r WHERE reason IS NOT NULL
"""


def unsafe_keys_job(spark, data_dir: str) -> DataFrame:
    """(key, reason) for each distinct key with a path problem.

    Reads the tables stored in ``data_dir``.
    """
    return unsafe_keys(load_table(spark, data_dir, "object_listing"))


def _differs(size_a, size_b, md5, etag) -> F.Column:
    """Sizes differ, or a single-part etag and a known md5 disagree (case-insensitively)."""
    single_part = ~F.col(etag).contains("-")
    digest_differs = (F.col(md5).isNotNull() & single_part
                      & (F.lower(F.col(md5)) != F.lower(F.col(etag))))
    return (F.col(size_a) != F.col(size_b)) | digest_differs


def sync_upload_plan(local: DataFrame, listing: DataFrame) -> DataFrame:
    """(rel_key, size, action 'new'|'changed') for local files to upload."""
    files = local.where(~F.col("is_dir")).select("rel_key", "size", "md5")
    objects = listed_files(listing).select(F.col("key").alias("rel_key"),
                                           F.col("size").alias("obj_size"), "etag")
    j = files.join(objects, "rel_key", "left")
    action = (F.when(F.col("obj_size").isNull(), "new")
              .when(_differs("size", "obj_size", "md5", "etag"), "changed"))
    return j.select("rel_key", "size", action.alias("action")).where(F.col("action").isNotNull())


_OBJECTS_SQL = """objects AS (
  SELECT key, arg_max_null(size, (last_modified, size)) AS osize,
         regexp_replace(arg_max_null(etag, (last_modified, size)), '^"(.*)"$', '\\1') AS etag
  FROM object_listing WHERE NOT ends_with(key, '/') GROUP BY key)"""

SYNC_UPLOAD_PLAN_SQL = f"""
WITH {_OBJECTS_SQL},
j AS (SELECT l.rel_key, l.size, l.md5, o.osize, o.etag FROM local_files l
      LEFT JOIN objects o ON o.key = l.rel_key WHERE NOT l.is_dir),
a AS (SELECT rel_key, size, CASE WHEN osize IS NULL THEN 'new'
        WHEN size <> osize OR (md5 IS NOT NULL AND NOT contains(etag, '-')
                               AND lower(md5) <> lower(etag)) THEN 'changed' END AS action FROM j)
SELECT rel_key, size, action FROM a WHERE action IS NOT NULL
"""


def sync_upload_plan_job(spark, data_dir: str) -> DataFrame:
    """(rel_key, size, action 'new'|'changed') for local files to upload.

    Reads the tables stored in ``data_dir``.
    """
    return sync_upload_plan(load_table(spark, data_dir, "local_files"),
                            load_table(spark, data_dir, "object_listing"))


def sync_download_plan(listing: DataFrame, local: DataFrame, prefix: str = "") -> DataFrame:
    """(key, size, action 'missing'|'changed') for objects to download."""
    objects = listed_files(listing).where(F.col("key").startswith(prefix)).select("key", "size", "etag")
    files = local.where(~F.col("is_dir")).select(F.col("rel_key").alias("key"),
                                                 F.col("size").alias("local_size"), "md5")
    j = objects.join(files, "key", "left")
    action = (F.when(F.col("local_size").isNull(), "missing")
              .when(_differs("size", "local_size", "md5", "etag"), "changed"))
    return j.select("key", "size", action.alias("action")).where(F.col("action").isNotNull())


SYNC_DOWNLOAD_PLAN_SQL = f"""
WITH {_OBJECTS_SQL},
j AS (SELECT o.key, o.osize AS size, o.etag, l.size AS lsize, l.md5 FROM objects o
      LEFT JOIN (SELECT * FROM local_files WHERE NOT is_dir) l ON l.rel_key = o.key),
a AS (SELECT key, size, CASE WHEN lsize IS NULL THEN 'missing'
        WHEN size <> lsize OR (md5 IS NOT NULL AND NOT contains(etag, '-')
                               AND lower(md5) <> lower(etag)) THEN 'changed' END AS action FROM j)
SELECT key, size, action FROM a WHERE action IS NOT NULL
"""


def sync_download_plan_job(spark, data_dir: str) -> DataFrame:
    """(key, size, action 'missing'|'changed') for objects to download.

    Reads the tables stored in ``data_dir``.
    """
    return sync_download_plan(load_table(spark, data_dir, "object_listing"),
                              load_table(spark, data_dir, "local_files"))


def orphan_objects(images: DataFrame, listing: DataFrame,
                   roots=("fruit-shots/Training/", "fruit-shots/Test/")) -> DataFrame:
    """(key, side) for keys only in the scan ('scan_only') or only listed ('listing_only')."""
    scanned = images.select(P.object_key("origin").alias("key")).distinct().withColumn("s", F.lit(1))
    under = F.lit(False)
    for r in roots:
        under = under | F.col("key").startswith(r)
    listed = (listing.select("key").where(under & ~P.is_folder_key("key")).distinct()
              .withColumn("l", F.lit(1)))
    j = scanned.join(listed, "key", "full_outer")
    side = F.when(F.col("l").isNull(), "scan_only").when(F.col("s").isNull(), "listing_only")
    return j.select("key", side.alias("side")).where(F.col("side").isNotNull())


ORPHAN_OBJECTS_SQL = """
WITH s AS (SELECT DISTINCT url_decode(regexp_replace(image.origin, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/', ''))
           AS key FROM image_scan),
l AS (SELECT DISTINCT key FROM object_listing
      WHERE (starts_with(key, 'fruit-shots/Training/') OR starts_with(key, 'fruit-shots/Test/'))
        AND NOT ends_with(key, '/'))
SELECT key, 'scan_only' AS side FROM s WHERE key NOT IN (SELECT key FROM l)
UNION ALL
SELECT key, 'listing_only' AS side FROM l WHERE key NOT IN (SELECT key FROM s)
"""


def orphan_objects_job(spark, data_dir: str) -> DataFrame:
    """(key, side) for keys only in the scan ('scan_only') or only listed ('listing_only').

    Reads the tables stored in ``data_dir``.
    """
    return orphan_objects(load_table(spark, data_dir, "image_scan").select("image.origin"),
                          load_table(spark, data_dir, "object_listing"))


def thumbnail_catalog(images: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per decodable image with its listed object's size, etag and change time."""
    facts = (images.where(F.col("height") > 0).select("origin", "height", "width", "nChannels")
             .dropDuplicates(["origin"])
             .select("origin", P.object_key("origin").alias("key"), P.label("origin").alias("label"),
                     P.split_of("origin").alias("split"), "height", "width", "nChannels"))
    objects = clean_listing(listing).select("key", "size", "etag", "last_modified")
    return facts.join(objects, "key", "left").select(
        "origin", "key", "label", "split", "height", "width", "nChannels",
        "size", "etag", "last_modified")


def thumbnail_catalog_job(spark, data_dir: str) -> DataFrame:
    """One row per decodable image with its listed object's size, etag and change time.

    Reads the tables stored in ``data_dir``.
    """
    images = image_rows(spark, data_dir, pixel_work=False).select("origin", "height", "width",
                                                                  "nChannels")
    return thumbnail_catalog(images, load_table(spark, data_dir, "object_listing"))


THUMBNAIL_CATALOG_SQL = """
WITH f AS (SELECT DISTINCT image.origin AS origin, image.height AS height, image.width AS width,
                  image.nChannels AS nChannels FROM image_scan WHERE image.height > 0),
k AS (SELECT origin, url_decode(regexp_replace(origin, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/', '')) AS key,
             url_decode(string_split(origin, '/')[-2]) AS label,
             string_split(origin, '/')[list_position(string_split(origin, '/'), 'fruit-shots') + 1]
               AS split, height, width, nChannels FROM f),
o AS (SELECT key, arg_max_null(size, (last_modified, size)) AS size,
             regexp_replace(arg_max_null(etag, (last_modified, size)), '^"(.*)"$', '\\1') AS etag,
             max(last_modified) AS last_modified FROM object_listing GROUP BY key)
SELECT k.origin, k.key, k.label, k.split, k.height, k.width, k.nChannels, o.size, o.etag,
       o.last_modified
FROM k LEFT JOIN o USING (key)
"""


def object_size_quantiles(listing: DataFrame, qs=(0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """(storage_class, q, objects, size_q) with size_q from Greenwald-Khanna sketches."""
    files = listed_files(listing)
    agg = files.groupBy("storage_class").agg(
        F.count("*").alias("objects"),
        F.percentile_approx("size", list(qs), accuracy).alias("sizes"))
    return agg.select("storage_class", "objects",
                      F.posexplode("sizes").alias("i", "size_q")).select(
        "storage_class", F.element_at(F.array(*[F.lit(q) for q in qs]),
                                      (F.col("i") + 1).cast("int")).alias("q"),
        "objects", "size_q")


def approx_object_size_quantiles_job(spark, data_dir: str) -> DataFrame:
    """(storage_class, q, objects, size_q) with size_q from Greenwald-Khanna sketches.

    Reads the tables stored in ``data_dir``.
    """
    return object_size_quantiles(load_table(spark, data_dir, "object_listing"))



def etag_duplicate_objects(listing: DataFrame) -> DataFrame:
    """(key, etag, copies, group_key, freed_bytes) for files sharing a single-part etag.

    Multipart etags ('<hex>-<parts>') do not identify content and are left
    out. ``freed_bytes`` is what keeping only ``group_key`` would free.
    """
    files = listed_files(listing).where(~F.col("etag").contains("-"))
    groups = (files.groupBy("etag")
              .agg(F.count("*").alias("copies"), F.min("key").alias("group_key"),
                   F.sum("size").alias("_total"), F.min_by("size", "key").alias("_kept"))
              .where(F.col("copies") > 1)
              .select("etag", "copies", "group_key",
                      (F.col("_total") - F.col("_kept")).alias("freed_bytes")))
    return files.select("key", "etag").join(groups, "etag").select(
        "key", "etag", "copies", "group_key", "freed_bytes")


ETAG_DUPLICATE_OBJECTS_SQL = """
WITH f AS (SELECT key, arg_max_null(size, (last_modified, size)) AS size,
                  regexp_replace(arg_max_null(etag, (last_modified, size)), '^"(.*)"$', '\\1') AS etag
           FROM object_listing WHERE NOT ends_with(key, '/') GROUP BY key),
s AS (SELECT * FROM f WHERE NOT contains(etag, '-')),
g AS (SELECT etag, count(*) AS copies, min(key) AS group_key,
             CAST(sum(size) - arg_min(size, key) AS BIGINT) AS freed_bytes
      FROM s GROUP BY etag HAVING count(*) > 1)
SELECT s.key, s.etag, g.copies, g.group_key, g.freed_bytes FROM s JOIN g USING (etag)
"""


def etag_duplicate_objects_job(spark, data_dir: str) -> DataFrame:
    """(key, etag, copies, group_key, freed_bytes) for files sharing a single-part etag.

    Reads the tables stored in ``data_dir``.
    """
    return etag_duplicate_objects(load_table(spark, data_dir, "object_listing"))


def upload_backlog_by_folder(plan: DataFrame) -> DataFrame:
    """(folder, new_files, changed_files, bytes) from an upload plan."""
    return (plan.withColumn("folder", P.parent_folder("rel_key")).groupBy("folder")
            .agg(F.sum((F.col("action") == "new").cast("long")).alias("new_files"),
                 F.sum((F.col("action") == "changed").cast("long")).alias("changed_files"),
                 F.sum("size").alias("bytes")))


def upload_backlog_by_folder_job(spark, data_dir: str) -> DataFrame:
    """(folder, new_files, changed_files, bytes) from an upload plan.

    Reads the tables stored in ``data_dir``.
    """
    return upload_backlog_by_folder(sync_upload_plan_job(spark, data_dir))


UPLOAD_BACKLOG_BY_FOLDER_SQL = f"""
WITH plan AS ({SYNC_UPLOAD_PLAN_SQL})
SELECT CASE WHEN strpos(rel_key, '/') = 0 THEN ''
            ELSE left(rel_key, length(rel_key) - length(split_part(rel_key, '/', -1)) - 1) END AS folder,
       CAST(count(*) FILTER (WHERE action = 'new') AS BIGINT) AS new_files,
       CAST(count(*) FILTER (WHERE action = 'changed') AS BIGINT) AS changed_files,
       CAST(sum(size) AS BIGINT) AS bytes
FROM plan GROUP BY 1
"""
