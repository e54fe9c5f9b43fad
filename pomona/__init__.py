"""pomona: image-collection analytics on Apache Spark.

The library turns a class-per-folder image collection (decoded by Spark's
``image`` source or stored as an image table) into labelled, resized,
normalised tensors, runs a user-supplied ONNX network over them in batches,
reduces the features with PCA and trains and evaluates classifiers. It also
plans and runs distributed copies between object stores and local trees and
reports on their listings and transfer logs.

Every public function takes and returns Spark DataFrames; nothing is pulled
through the driver except fitted model weights and other results whose size is
bounded by a parameter (component count, layer widths, class count).
"""

__version__ = "0.1.0"
