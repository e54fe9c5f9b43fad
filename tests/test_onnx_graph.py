import numpy as np
import onnxruntime as ort

from pomona.functions import onnx_graph as g


def test_small_conv_model_matches_numpy():
    sess = ort.InferenceSession(g.small_conv_model(), providers=["CPUExecutionProvider"])
    x = np.random.default_rng(0).uniform(-120, 140, size=(2, 3, 224, 224)).astype(np.float32)
    fmap, pooled, probs = sess.run(["feature_map", "pooled", "probabilities"], {"input": x})
    cw, cb, dw, db = g.small_conv_weights()
    blocks = x.astype(np.float64).reshape(2, 3, 7, 32, 7, 32)
    ref = np.maximum(np.einsum("ncyixj,ocij->noyx", blocks, cw) + cb[None, :, None, None], 0)
    assert np.allclose(fmap, ref, rtol=1e-4, atol=1e-3)
    assert np.allclose(pooled, ref.mean(axis=(2, 3)), rtol=1e-4, atol=1e-3)
    logits = ref.mean(axis=(2, 3)) @ dw + db
    e = np.exp(logits - logits.max(1, keepdims=True))
    assert np.allclose(probs, e / e.sum(1, keepdims=True), atol=1e-5)


def test_channel_mean_model():
    sess = ort.InferenceSession(g.channel_mean_model(4, 5), providers=["CPUExecutionProvider"])
    x = np.arange(2 * 3 * 4 * 5, dtype=np.float32).reshape(2, 3, 4, 5)
    assert np.allclose(sess.run(None, {"input": x})[0], x.mean(axis=(2, 3)))
