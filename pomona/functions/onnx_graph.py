"""A small writer for ONNX model files, for building simple networks without
the ``onnx`` package.

The ONNX format is a protocol-buffer message (``ModelProto``). This module
encodes the handful of fields that a feed-forward graph needs: nodes with
attributes, float initialisers, typed inputs and outputs. ONNX Runtime loads
the result directly.

It also defines two small networks with formula-defined weights:

* :func:`channel_mean_model`: the per-channel mean of the input (a global
  average pool), a fixed feature extractor;
* :func:`small_conv_model`: convolution -> ReLU (``feature_map``) -> global
  average pool (``pooled``) -> dense -> softmax (``probabilities``).

They exercise the inference path; they are not trained image models.
"""

from __future__ import annotations

import struct

import numpy as np

FLOAT = 1  # TensorProto.FLOAT
INT64 = 7  # TensorProto.INT64

# AttributeProto.AttributeType values
_ATTR_FLOAT, _ATTR_INT, _ATTR_STRING, _ATTR_FLOATS, _ATTR_INTS = 1, 2, 3, 6, 7


def _varint(value: int) -> bytes:
    if value < 0:
        value += 1 << 64
    out = bytearray()
    while True:
        byte = value & 0x7F
        value >>= 7
        if value:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _int_field(field: int, value: int) -> bytes:
    return _key(field, 0) + _varint(value)


def _bytes_field(field: int, value: bytes) -> bytes:
    return _key(field, 2) + _varint(len(value)) + value


def _str_field(field: int, value: str) -> bytes:
    return _bytes_field(field, value.encode("utf-8"))


def _float_field(field: int, value: float) -> bytes:
    return _key(field, 5) + struct.pack("<f", value)


def tensor(name: str, array: np.ndarray) -> bytes:
    """A ``TensorProto`` holding a float32 or int64 array as raw little-endian data."""
    array = np.asarray(array)
    if array.dtype.kind == "f":
        array, dtype = array.astype("<f4"), FLOAT
    else:
        array, dtype = array.astype("<i8"), INT64
    msg = b"".join(_int_field(1, d) for d in array.shape)
    msg += _int_field(2, dtype) + _str_field(8, name) + _bytes_field(9, array.tobytes())
    return msg


def _attribute(name: str, value) -> bytes:
    msg = _str_field(1, name)
    if isinstance(value, float):
        return msg + _float_field(2, value) + _int_field(20, _ATTR_FLOAT)
    if isinstance(value, int):
        return msg + _int_field(3, value) + _int_field(20, _ATTR_INT)
    if isinstance(value, str):
        return msg + _bytes_field(4, value.encode()) + _int_field(20, _ATTR_STRING)
    if all(isinstance(v, int) for v in value):
        return msg + b"".join(_int_field(8, v) for v in value) + _int_field(20, _ATTR_INTS)
    return msg + b"".join(_float_field(7, float(v)) for v in value) + _int_field(20, _ATTR_FLOATS)


def node(op_type: str, inputs: list[str], outputs: list[str], name: str = "", **attrs) -> bytes:
    """A ``NodeProto``: one operator applied to named inputs."""
    msg = b"".join(_str_field(1, i) for i in inputs)
    msg += b"".join(_str_field(2, o) for o in outputs)
    msg += _str_field(3, name or f"{op_type}_{outputs[0]}") + _str_field(4, op_type)
    msg += b"".join(_bytes_field(5, _attribute(k, v)) for k, v in sorted(attrs.items()))
    return msg


def value_info(name: str, shape: list, elem_type: int = FLOAT) -> bytes:
    """A ``ValueInfoProto`` for a tensor; ``None`` or a string in ``shape`` is symbolic."""
    dims = b""
    for d in shape:
        if isinstance(d, int):
            dims += _bytes_field(1, _int_field(1, d))
        else:
            dims += _bytes_field(1, _str_field(2, d or "N"))
    tensor_type = _int_field(1, elem_type) + _bytes_field(2, dims)
    return _str_field(1, name) + _bytes_field(2, _bytes_field(1, tensor_type))


def model(nodes: list[bytes], inputs: list[bytes], outputs: list[bytes],
          initializers: list[bytes] = (), opset: int = 17, name: str = "graph") -> bytes:
    """Serialise a ``ModelProto`` from encoded nodes, values and initialisers."""
    graph = b"".join(_bytes_field(1, n) for n in nodes)
    graph += _str_field(2, name)
    graph += b"".join(_bytes_field(5, t) for t in initializers)
    graph += b"".join(_bytes_field(11, i) for i in inputs)
    graph += b"".join(_bytes_field(12, o) for o in outputs)
    opset_id = _str_field(1, "") + _int_field(2, opset)
    return (_int_field(1, 8) + _str_field(2, "pomona") + _bytes_field(7, graph)
            + _bytes_field(8, opset_id))


def channel_mean_model(height: int = 224, width: int = 224) -> bytes:
    """Input ``input`` (N, 3, H, W) -> output ``pooled`` (N, 3): mean of each channel."""
    nodes = [
        node("GlobalAveragePool", ["input"], ["gap"]),
        node("Flatten", ["gap"], ["pooled"], axis=1),
    ]
    return model(nodes, [value_info("input", [None, 3, height, width])],
                 [value_info("pooled", [None, 3])])


def small_conv_weights(channels: int = 8, kernel: int = 32, classes: int = 5):
    """Formula-defined weights of :func:`small_conv_model` (integers over 2**k)."""
    o, c, y, x = np.meshgrid(np.arange(channels), np.arange(3), np.arange(kernel),
                             np.arange(kernel), indexing="ij")
    conv_w = (((o * 7 + c * 3 + y * 5 + x * 11 + o * y) % 9) - 4) / 4096.0
    conv_b = (np.arange(channels) % 3 - 1) / 8.0
    i, j = np.meshgrid(np.arange(channels), np.arange(classes), indexing="ij")
    dense_w = (((i * 5 + j * 3) % 7) - 3) / 16.0
    dense_b = np.zeros(classes)
    return conv_w, conv_b, dense_w, dense_b


def small_conv_model(size: int = 224, channels: int = 8, kernel: int = 32,
                     classes: int = 5) -> bytes:
    """A small convolutional network over (N, 3, size, size) inputs.

    Outputs: ``feature_map`` (N, channels, size/kernel, size/kernel) after ReLU,
    ``pooled`` (N, channels) and ``probabilities`` (N, classes).
    """
    conv_w, conv_b, dense_w, dense_b = small_conv_weights(channels, kernel, classes)
    side = size // kernel
    nodes = [
        node("Conv", ["input", "conv_w", "conv_b"], ["conv"], kernel_shape=[kernel, kernel],
             strides=[kernel, kernel]),
        node("Relu", ["conv"], ["feature_map"]),
        node("GlobalAveragePool", ["feature_map"], ["gap"]),
        node("Flatten", ["gap"], ["pooled"], axis=1),
        node("Gemm", ["pooled", "dense_w", "dense_b"], ["logits"]),
        node("Softmax", ["logits"], ["probabilities"], axis=1),
    ]
    inits = [tensor("conv_w", conv_w), tensor("conv_b", conv_b),
             tensor("dense_w", dense_w), tensor("dense_b", dense_b)]
    outputs = [value_info("feature_map", [None, channels, side, side]),
               value_info("pooled", [None, channels]),
               value_info("probabilities", [None, classes])]
    return model(nodes, [value_info("input", [None, 3, size, size])], outputs, inits)
