"""NumPy forward and backward passes of a small dense network, run inside tasks.

The network is ``input -> [dense -> ReLU -> dropout] * h -> dense -> softmax``
trained with categorical cross-entropy by minibatch SGD with momentum
(optionally Nesterov) and the time-based decay ``lr / (1 + decay * step)``.
Weights travel between the driver and the tasks as one flat float64 array
(:func:`pack` / :func:`unpack`); their size depends only on the layer widths.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class MlpSpec:
    layers: tuple = (784, 128, 128, 10)
    dropout: float = 0.2
    learning_rate: float = 0.01
    momentum: float = 0.9
    nesterov: bool = True
    decay: float = 1e-6
    epochs: int = 20
    batch_size: int = 64
    seed: int = 42
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def shapes(self):
        return [(a, b) for a, b in zip(self.layers[:-1], self.layers[1:])]

    @property
    def size(self) -> int:
        return sum(a * b + b for a, b in self.shapes)


def init_weights(spec: MlpSpec) -> np.ndarray:
    """Glorot-uniform kernels and zero biases, from the spec's seed."""
    rng = np.random.default_rng(spec.seed)
    parts = []
    for a, b in spec.shapes:
        limit = np.sqrt(6.0 / (a + b))
        parts += [rng.uniform(-limit, limit, size=(a, b)).reshape(-1), np.zeros(b)]
    return np.concatenate(parts)


def unpack(flat: np.ndarray, spec: MlpSpec):
    out, pos = [], 0
    for a, b in spec.shapes:
        w = flat[pos:pos + a * b].reshape(a, b)
        pos += a * b
        bias = flat[pos:pos + b]
        pos += b
        out.append((w, bias))
    return out


def pack(params) -> np.ndarray:
    return np.concatenate([np.concatenate([w.reshape(-1), b]) for w, b in params])


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def predict_proba(flat: np.ndarray, spec: MlpSpec, x: np.ndarray) -> np.ndarray:
    """Class probabilities without dropout."""
    params = unpack(flat, spec)
    h = x
    for i, (w, b) in enumerate(params):
        h = h @ w + b
        if i < len(params) - 1:
            h = np.maximum(h, 0.0)
    return _softmax(h)


def loss_and_accuracy(flat: np.ndarray, spec: MlpSpec, x: np.ndarray, y: np.ndarray):
    """Summed cross-entropy and number of correct arg-max predictions."""
    if len(x) == 0:
        return 0.0, 0
    p = predict_proba(flat, spec, x)
    loss = -np.log(np.clip(p[np.arange(len(y)), y], 1e-12, None)).sum()
    return float(loss), int((np.argmax(p, axis=1) == y).sum())


def train_epoch(flat: np.ndarray, velocity: np.ndarray, spec: MlpSpec, x: np.ndarray,
                y: np.ndarray, rng: np.random.Generator, step: int):
    """One pass over (x, y) in shuffled minibatches; returns weights, velocity, steps taken."""
    params = [(w.copy(), b.copy()) for w, b in unpack(flat, spec)]
    vel = [(w.copy(), b.copy()) for w, b in unpack(velocity, spec)]
    n = len(x)
    order = rng.permutation(n)
    last = len(params) - 1
    steps = 0
    for start in range(0, n, spec.batch_size):
        idx = order[start:start + spec.batch_size]
        xb, yb = x[idx], y[idx]
        acts, masks = [xb], []
        h = xb
        for i, (w, b) in enumerate(params):
            h = h @ w + b
            if i < last:
                h = np.maximum(h, 0.0)
                if spec.dropout > 0:
                    keep = (rng.random(h.shape) >= spec.dropout) / (1.0 - spec.dropout)
                    h = h * keep
                    masks.append(keep)
                else:
                    masks.append(None)
            acts.append(h)
        grad = _softmax(acts[-1])
        grad[np.arange(len(yb)), yb] -= 1.0
        grad /= len(yb)
        lr = spec.learning_rate / (1.0 + spec.decay * (step + steps))
        for i in range(last, -1, -1):
            w, b = params[i]
            gw = acts[i].T @ grad
            gb = grad.sum(axis=0)
            if i > 0:
                grad = grad @ w.T
                if masks[i - 1] is not None:
                    grad = grad * masks[i - 1]
                grad = grad * (acts[i] > 0)
            vw, vb = vel[i]
            vw = spec.momentum * vw - lr * gw
            vb = spec.momentum * vb - lr * gb
            if spec.nesterov:
                w = w + spec.momentum * vw - lr * gw
                b = b + spec.momentum * vb - lr * gb
            else:
                w = w + vw
                b = b + vb
            params[i] = (w, b)
            vel[i] = (vw, vb)
        steps += 1
    return pack(params), pack(vel), steps
