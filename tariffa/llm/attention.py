"""A small causal self-attention model over token classes, in numpy.

One attention layer with learned distance biases predicts the class of the next token:
first its group, then the member of that group, both from the context.
Windows overlap: each scores ``STEP`` tokens and sees ``CONTEXT`` more before them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

INPUTS = 1024
GROUPS = 32
MEMBERS = 32
OUTPUTS = GROUPS * MEMBERS
WIDTH = 16
CONTEXT = 8
STEP = 24
BATCH = 64
START = 0  # the input class before a text begins
_DISTANCE = np.arange(STEP)[:, None] + CONTEXT - np.arange(CONTEXT + STEP)
_SEEN = _DISTANCE >= 0

Weights = dict[str, np.ndarray]


class Windows(NamedTuple):
    """Input classes per window, flat positions of the targets, which of them count, and their text."""

    inputs: np.ndarray
    targets: np.ndarray
    valid: np.ndarray
    row: np.ndarray


def windows(classes: np.ndarray, sizes: np.ndarray) -> Windows:
    """Cut texts, joined in ``classes``, into windows that score each token once."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    before = np.r_[START, classes[:-1]]
    before[begins[sizes > 0]] = START
    many = -(-sizes // STEP)
    row = np.repeat(np.arange(len(sizes)), many)
    first = begins[row] + STEP * (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many))
    at = first[:, None] + np.arange(-CONTEXT, STEP)
    inputs = np.where(at < begins[row][:, None], START, before[np.clip(at, 0, len(before) - 1)])
    targets = at[:, CONTEXT:]
    valid = targets < ends[row][:, None]
    return Windows(inputs, np.minimum(targets, len(before) - 1), valid, row)


def new_weights(shares: np.ndarray, seed: int = 0) -> Weights:
    """Untrained weights that predict the output classes' ``shares`` whatever the context."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / WIDTH ** 0.5).astype(np.float32)
    groups = shares.reshape(GROUPS, MEMBERS)
    return {"embed": draw(INPUTS, WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH), "last": draw(WIDTH, WIDTH), "distance": np.zeros(CONTEXT + STEP, np.float32),
            "group": np.zeros((WIDTH, GROUPS), np.float32), "group_bias": np.log(groups.sum(1)).astype(np.float32),
            "gate": np.ones((GROUPS, WIDTH), np.float32) + draw(GROUPS, WIDTH),
            "member": np.zeros((WIDTH, MEMBERS), np.float32),
            "member_bias": np.log(groups / groups.sum(1, keepdims=True)).astype(np.float32)}


def _distance_bias(distance: np.ndarray) -> np.ndarray:
    """What each distance adds to attention; positions still to come are masked."""
    return np.where(_SEEN, distance[np.maximum(_DISTANCE, 0)], np.float32(-1e9))


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place; a common shift, which ratios don't show, keeps them finite."""
    top = x.max(initial=0)
    if top > 60:
        x -= top - 60
    return np.exp(x, out=x)


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which is kept; a product is faster than a reduction of short rows."""
    return np.maximum(x @ np.ones((x.shape[-1], 1), x.dtype), np.finfo(np.float32).tiny)


def log_probabilities(weights: Weights, inputs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural log probability of the ``wanted`` output class at every scored position."""
    embed = weights["embed"]
    queries, keys = embed @ weights["query"] * np.float32(WIDTH ** -0.5), embed @ weights["key"]
    values, last = embed @ weights["value"], embed @ weights["last"]
    bias = _distance_bias(weights["distance"])
    result = np.empty(wanted.shape, np.float32)
    for i in range(0, len(inputs), BATCH):
        x = inputs[i:i + BATCH]
        scored = x[:, CONTEXT:]
        attention = queries.take(scored, 0) @ keys.take(x, 0).transpose(0, 2, 1)
        attention += bias
        state = _exp(attention) @ values.take(x, 0)
        state /= _sums(attention)
        state += last.take(scored, 0)
        state = state.reshape(-1, WIDTH)
        group, member = np.divmod(wanted[i:i + BATCH].ravel(), MEMBERS)
        chances = state @ weights["group"]
        chances += weights["group_bias"]
        inside = (state * weights["gate"].take(group, 0)) @ weights["member"]
        inside += weights["member_bias"].take(group, 0)
        row = np.arange(len(group))
        goal = _exp(chances)[row, group] / _sums(chances)[:, 0]
        goal_inside = _exp(inside)[row, member] / _sums(inside)[:, 0]
        least = np.finfo(np.float32).tiny
        result[i:i + BATCH] = (np.log(np.maximum(goal, least)) + np.log(np.maximum(goal_inside, least))).reshape(scored.shape)
    return result


def gradients(w: Weights, x: np.ndarray, wanted: np.ndarray, valid: np.ndarray) -> Weights:
    """Gradients of the mean loss over the valid positions of one batch of windows."""
    scale = np.float32(WIDTH ** -0.5)
    flat = lambda t: t.reshape(-1, WIDTH)  # one large product is faster than many small ones
    e, s = w["embed"].take(x, 0), w["embed"].take(x[:, CONTEXT:], 0)
    q, k, v = ((flat(t) @ w[name]).reshape(t.shape) for t, name in ((s, "query"), (e, "key"), (e, "value")))
    q *= scale
    a = q @ k.transpose(0, 2, 1)
    a += _distance_bias(w["distance"])
    a /= _sums(_exp(a))
    attended = a @ v
    z = flat(attended) + flat(s) @ w["last"]

    group, member = np.divmod(wanted.ravel(), MEMBERS)
    row, counted = np.arange(len(group)), (valid / max(valid.sum(), 1)).astype(np.float32).reshape(-1, 1)
    in_group = np.zeros((len(group), GROUPS), z.dtype)
    in_group[row, group] = 1
    d = z @ w["group"]
    d += w["group_bias"]
    d *= counted / _sums(_exp(d))
    d[row, group] -= counted[:, 0]
    gate = w["gate"].take(group, 0)
    gated = z * gate
    m = gated @ w["member"]
    m += w["member_bias"].take(group, 0)
    m *= counted / _sums(_exp(m))
    m[row, member] -= counted[:, 0]
    dgated = m @ w["member"].T

    dz = (d @ w["group"].T + dgated * gate).reshape(s.shape)
    ds = dz @ v.transpose(0, 2, 1)
    ds -= np.einsum("ijk,ijk->ij", dz, attended)[..., None]
    ds *= a
    dq, dk, dv = flat(ds @ k) * scale, flat(ds.transpose(0, 2, 1) @ q), flat(a.transpose(0, 2, 1) @ dz)
    dz = flat(dz)
    de = (dk @ w["key"].T + dv @ w["value"].T).reshape(e.shape)
    de[:, CONTEXT:] += (dq @ w["query"].T + dz @ w["last"].T).reshape(s.shape)
    embed = np.stack([np.bincount(x.ravel(), part, len(w["embed"])) for part in flat(de).T], 1)
    distance = np.bincount(_DISTANCE[_SEEN], ds.sum(0)[_SEEN], CONTEXT + STEP).astype(np.float32)
    return {"embed": embed, "query": flat(s).T @ dq, "key": flat(e).T @ dk, "value": flat(e).T @ dv,
            "last": flat(s).T @ dz, "distance": distance, "group": z.T @ d, "group_bias": d.sum(0),
            "gate": in_group.T @ (dgated * z), "member": gated.T @ m, "member_bias": in_group.T @ m}


class Trainer:
    """Adam steps on batches of windows; all weights are views of one vector."""

    def __init__(self, weights: Weights, rate: float = 1e-2):
        self.flat = np.concatenate([w.ravel() for w in weights.values()])
        cuts = np.cumsum([w.size for w in weights.values()])[:-1]
        self.weights = {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), np.split(self.flat, cuts))}
        self.mean, self.square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.rate, self.steps = rate, 0

    def step(self, inputs: np.ndarray, wanted: np.ndarray, valid: np.ndarray) -> None:
        self.steps += 1
        found = gradients(self.weights, inputs, wanted, valid)
        g = np.concatenate([found[name].ravel() for name in self.weights]).astype(np.float32)
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        change = np.sqrt(self.square / (1 - 0.99 ** self.steps))
        change += 1e-8
        self.flat -= self.rate / (1 - 0.9 ** self.steps) * self.mean / change
