"""Feature extraction jobs: images -> network features -> principal components.

The flagship job, :func:`image_projection`, places every labelled image of a
class-per-folder collection on the first two principal components of its
network features and exports ``origin, label, pca_features`` as CSV.

Plan shape: one scan; repeated files removed without shuffling pixels
(:func:`pomona.operators.dedup.distinct_by_key`); label, resize, normalise and
infer fused into one Arrow UDF per task; the narrow feature table written once
to shared storage so the network runs once per image, and both the PCA fit
and the projection read that table. Origin and label ride along with the
features, so no join is needed to reunite them with the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.paths import label as label_expr
from pomona.functions.vectors import vector_to_string
from pomona.operators import images as im
from pomona.operators.inference import ImageModel, class_probabilities, embed_images, feature_maps
from pomona.operators.pca import fit_pca, project
from pomona.session import remove_scratch, write_and_reload, write_scratch
from pomona.sources.csv import read_csv, write_csv


def labelled_features(images: DataFrame, model: ImageModel, output: str = "pooled",
                      counter=None) -> DataFrame:
    """(origin, label, features) for each distinct decodable image, written once."""
    return _feature_table(images, model, output, counter)[0]


def _feature_table(images: DataFrame, model: ImageModel, output: str, counter):
    distinct = im.decodable(im.distinct_images(images))
    feats = embed_images(distinct, model, output, counter).withColumn("label", label_expr("origin"))
    return write_scratch(feats.select("origin", "label", "features"), "features")


def projection_table(features: DataFrame, k: int = 2) -> DataFrame:
    """Add ``projection`` (k uncentred component scores) to a feature table."""
    fit = fit_pca(features, "features", k)
    if fit is None:
        return features.withColumn("projection", F.lit(None).cast("array<double>"))
    return project(features, "features", fit, "projection")


def image_projection(images: DataFrame, model: ImageModel, out_path: str,
                     output: str = "pooled", single_file: bool = True,
                     counter=None, keep_features: bool = False) -> DataFrame:
    """Flagship: (origin, label, pca_features '[p1,p2]') per image, written as CSV.

    The CSV in ``out_path`` is replaced; the returned DataFrame reads it back.
    ``single_file`` gathers the final three string columns into one part file;
    turn it off for very large collections. ``counter`` (an accumulator)
    counts the images fed to the network. The intermediate feature table is
    removed once the CSV is written unless ``keep_features`` is set.
    """
    feats, feats_path = _feature_table(images, model, output, counter)
    result = projection_table(feats, 2).select(
        "origin", "label", vector_to_string("projection").alias("pca_features"))
    write_csv(result, out_path, single_file=single_file)
    if not keep_features:
        remove_scratch(images.sparkSession, feats_path)
    return read_csv(images.sparkSession, out_path,
                    "origin string, label string, pca_features string")


def projection_points(images: DataFrame, model: ImageModel, output: str = "pooled") -> DataFrame:
    """Scatter-plot table: (origin, label, class_index, feature1, feature2).

    ``class_index`` numbers the output's distinct labels in code-point order;
    coordinates and index are computed on the image's own row.
    """
    feats = labelled_features(images, model, output)
    proj = projection_table(feats, 2)
    labels = (feats.select("label").distinct()
              .withColumn("class_index", F.dense_rank().over(
                  _global_order("label")) - 1))
    return (proj.join(F.broadcast(labels), "label", "left")
            .select("origin", "label", F.col("class_index").cast("int"),
                    F.col("projection")[0].alias("feature1"),
                    F.col("projection")[1].alias("feature2")))


def _global_order(column: str):
    from pyspark.sql import Window

    # Applied to the distinct labels only (one row per class folder), so the
    # single ordered window is small. Spark compares strings by UTF-8 bytes,
    # which is code-point order.
    return Window.orderBy(F.col(column))


def feature_map_pca(images: DataFrame, model: ImageModel, k: int = 50,
                    output: str = "feature_map") -> DataFrame:
    """(origin, label, pca): k component scores of each image's flattened feature map."""
    distinct = im.decodable(im.distinct_images(images))
    maps = feature_maps(distinct, model, output).withColumn("label", label_expr("origin"))
    maps = write_and_reload(maps.select("origin", "label", "feature_map"), "feature_maps")
    n = maps.count()
    if k >= n:
        raise ValueError(f"k={k} components need more than {n} images")
    fit = fit_pca(maps, "feature_map", k)
    return project(maps, "feature_map", fit, "pca").select("origin", "label", "pca")


def class_probability_scoring(images: DataFrame, model: ImageModel,
                              output: str = "probabilities") -> DataFrame:
    """(origin, probabilities, top_class, top_probability) for each distinct image."""
    distinct = im.decodable(im.distinct_images(images))
    return class_probabilities(distinct, model, output)


def class_centroids(features: DataFrame) -> DataFrame:
    """(label, images, centroid): element-wise mean feature vector per class.

    Vectors are summed with a map-side partial aggregation, so a hot class
    costs one partial sum per task, not one task holding the class.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    vec = features.select("label", array_to_vector(
        F.col("features").cast("array<double>")).alias("v"))
    return (vec.groupBy("label")
            .agg(F.count("*").alias("images"), Summarizer.mean(F.col("v")).alias("m"))
            .select("label", "images", vector_to_array("m").alias("centroid")))


# Jobs over a data folder of stored tables, each taking (spark, data_dir).

def default_model() -> ImageModel:
    """The bundled small convolutional network (see :mod:`pomona.functions.onnx_graph`)."""
    from pomona.functions.onnx_graph import small_conv_model

    return ImageModel(small_conv_model())


def _scan(spark, data_dir: str) -> DataFrame:
    from pomona.session import ship_package
    from pomona.tables import image_rows

    ship_package(spark)
    return image_rows(spark, data_dir)


def image_projection_job(spark, data_dir: str) -> DataFrame:
    """Flagship: (origin, label, pca_features '[p1,p2]') per image, written as CSV.

    Reads the tables stored in ``data_dir``.
    """
    from pomona.session import scratch_path

    return image_projection(_scan(spark, data_dir), default_model(),
                            scratch_path(spark, "image_projection_csv"))


def projection_points_job(spark, data_dir: str) -> DataFrame:
    """Scatter-plot table: (origin, label, class_index, feature1, feature2).

    Reads the tables stored in ``data_dir``.
    """
    return projection_points(_scan(spark, data_dir), default_model())


def embed_images_job(spark, data_dir: str) -> DataFrame:
    """The bundled small convolutional network (see :mod:`pomona.functions.onnx_graph`).

    Reads the tables stored in ``data_dir``.
    """
    images = im.decodable(im.distinct_images(_scan(spark, data_dir)))
    return embed_images(images, default_model(), "pooled")


def feature_maps_job(spark, data_dir: str) -> DataFrame:
    """The bundled small convolutional network (see :mod:`pomona.functions.onnx_graph`).

    Reads the tables stored in ``data_dir``.
    """
    images = im.decodable(im.distinct_images(_scan(spark, data_dir)))
    return feature_maps(images, default_model(), "feature_map")


def feature_map_pca50_job(spark, data_dir: str) -> DataFrame:
    """(origin, label, pca): k component scores of each image's flattened feature map.

    Reads the tables stored in ``data_dir``.
    """
    return feature_map_pca(_scan(spark, data_dir), default_model(), k=50)


def class_probability_scoring_job(spark, data_dir: str) -> DataFrame:
    """(origin, probabilities, top_class, top_probability) for each distinct image.

    Reads the tables stored in ``data_dir``.
    """
    return class_probability_scoring(_scan(spark, data_dir), default_model())


def class_centroid_features_job(spark, data_dir: str) -> DataFrame:
    """(label, images, centroid): element-wise mean feature vector per class.

    Reads the tables stored in ``data_dir``.
    """
    return class_centroids(labelled_features(_scan(spark, data_dir), default_model()))
