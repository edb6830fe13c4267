"""A small causal self-attention model over subword ids, in numpy.

The next id is predicted in two steps: its class, and the id within its class.
Frequent ids are a class of their own. How often classes and ids follow the last id
is counted in the whole corpus. One attention layer, which sees the ids before that,
learns by how much to correct the classes' counts.

Texts are scored in blocks. Each block attends to itself and to the block before
it, so that windows overlap, every id is scored once, and every id but the first
of a text has context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 32
WIDTH = 32
CLASSES = 128
OWN_CLASS = 104
SLOTS = 2048
# Blocks scored at a time: few enough for the processor's cache.
BATCH = 64
HIDDEN = np.float32(-1e9)

# Distance of each key in (previous block, block) to each query, and which ones lie ahead.
DISTANCE = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)[None, :]
AHEAD = DISTANCE < 0


@dataclass
class Vocabulary:
    """What ids are to the model: each id's ``slot`` (one of its own, or shared by
    the rare ids of a class) and the natural logarithm of its share ``within`` it,
    and each slot's class ``group``."""

    slot: np.ndarray
    within: np.ndarray
    group: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        """From each id's count in the training texts; ids never seen count half."""
        weights = np.maximum(counts, 0.5)
        order = np.argsort(-weights, kind="stable")
        # By falling frequency: classes of one id, then classes of about equal frequency.
        rare = weights[order][OWN_CLASS:]
        share = (np.cumsum(rare) - rare) / rare.sum()
        groups = np.append(np.arange(OWN_CLASS), OWN_CLASS + (share * (CLASSES - OWN_CLASS)).astype(np.int64))
        own = SLOTS - CLASSES
        slot = np.empty(len(counts), np.int32)
        slot[order] = np.where(np.arange(len(counts)) < own, np.arange(len(counts)), own + groups)
        total = np.bincount(slot, weights, SLOTS)
        return cls(slot, np.log(weights / total[slot]), np.append(groups[:own], np.arange(CLASSES)))


@dataclass
class Prior:
    """Natural logarithms of what follows each slot: the class, ``[slot, class]``,
    and the next slot within its class, ``[slot, slot]``."""

    classes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, words: Vocabulary, counts: np.ndarray) -> Prior:
        """From counts of neighbouring slots. Slots seldom seen lean on what is
        frequent in the corpus as a whole."""
        lean = 20.0
        member = np.zeros((SLOTS, CLASSES), np.float32)
        member[np.arange(SLOTS), words.group] = 1
        overall = counts.sum(axis=0) + 0.5 * (np.bincount(words.slot, minlength=SLOTS) > 0)
        by_class = counts @ member
        class_total = overall @ member
        classes = (by_class + lean * class_total / class_total.sum()) / (by_class.sum(axis=1, keepdims=True) + lean)
        slots = ((counts + lean * overall / class_total[words.group])
                 / (by_class + lean)[:, words.group])
        return cls(np.log(np.maximum(classes, 1e-12)).astype(np.float32), np.log(np.maximum(slots, 1e-12)).astype(np.float32))


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that change little about the counts' predictions."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(WIDTH)).astype(np.float32)
    return {"embed": normal(SLOTS, WIDTH), "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH), "near": np.linspace(2, -2, 2 * BLOCK, dtype=np.float32),
            "out": 0.1 * normal(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)}


def blocks(ids: np.ndarray, bounds: np.ndarray, start_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts out in whole blocks: the ids before each position, flags of the
    blocks that begin a text, and the place of each id in this layout."""
    lengths = np.diff(bounds)
    n_blocks = -(-lengths // BLOCK)
    first = np.cumsum(n_blocks) - n_blocks
    place = np.arange(len(ids)) + np.repeat(first * BLOCK - bounds[:-1], lengths)
    before = np.full(n_blocks.sum() * BLOCK, start_id, ids.dtype)
    before[place[:-1] + 1 if len(place) else place] = ids[:-1]
    before[first[lengths > 0] * BLOCK] = start_id
    begins = np.zeros(n_blocks.sum(), dtype=bool)
    begins[first[lengths > 0]] = True
    return before.reshape(-1, BLOCK), begins, place


def log10_probabilities(weights: dict[str, np.ndarray], words: Vocabulary, prior: Prior, ids: np.ndarray,
                        bounds: np.ndarray, start_id: int) -> np.ndarray:
    """For each text, the sum of its ids' log10 probabilities."""
    before, begins, place = blocks(ids, bounds, start_id)
    # The layer's inputs depend on one id each, so they are looked up instead of multiplied.
    embed = weights["embed"]
    queries, keys, values = (embed @ weights[name] for name in ("query", "key", "value"))
    near = np.where(AHEAD, HIDDEN, weights["near"][np.maximum(DISTANCE, 0)])
    after = prior.classes + weights["bias"]
    slots = np.concatenate([np.zeros((1, BLOCK), np.int32), words.slot[before]])
    target = np.zeros(begins.size * BLOCK, np.int64)
    target[place] = words.group[words.slot[ids]]
    result = np.empty(len(target), np.float32)
    ones = np.ones(2 * BLOCK, np.float32), np.ones(CLASSES, np.float32)
    for at in range(0, len(begins), BATCH):
        part = slots[at:at + BATCH + 1]
        n = len(part) - 1
        # Each block's window of keys starts with the block before it.
        k, v = (np.lib.stride_tricks.as_strided(rows, (n, 2 * BLOCK, WIDTH), (rows.strides[0], *rows.strides[1:]))
                for rows in (keys[part], values[part]))
        share = queries[part[1:]] @ k.transpose(0, 2, 1)
        share += near
        for block in np.flatnonzero(begins[at:at + BATCH]):
            share[block, :, :BLOCK] = HIDDEN
        share -= share.max(axis=2, keepdims=True)
        np.exp(share, out=share)
        hidden = share @ v
        hidden /= (share @ ones[0])[:, :, None]
        hidden += embed[part[1:]]
        logits = np.maximum(hidden, 0, out=hidden).reshape(-1, WIDTH) @ weights["out"]
        logits += after[part[1:].reshape(-1)]
        rows = slice(at * BLOCK, at * BLOCK + len(logits))
        chosen = logits[np.arange(len(logits)), target[rows]]
        np.minimum(logits, 80, out=logits)  # the largest exponent that stays finite
        result[rows] = np.minimum(chosen, 80) - np.log(np.exp(logits, out=logits) @ ones[1])
    last = slots[1:].reshape(-1)[place]
    chosen = result[place] + prior.slots[last, words.slot[ids]] + words.within[ids]
    total = np.concatenate(([0], np.cumsum(chosen)))
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.log(10)


def gradients(weights: dict[str, np.ndarray], seen: np.ndarray, begins: np.ndarray, target: np.ndarray,
              prior: Prior) -> tuple[float, dict[str, np.ndarray]]:
    """The mean loss over positions with a target (the others are -1) and its gradients.
    ``seen`` holds the slots of each block behind those of the block before it."""
    flat = lambda x: x.reshape(-1, x.shape[-1])
    ones = np.ones(2 * BLOCK, np.float32), np.ones(CLASSES, np.float32)
    s = weights["embed"][seen]
    e = np.ascontiguousarray(s[:, BLOCK:])
    q = (flat(e) @ weights["query"]).reshape(e.shape)
    k, v = ((flat(s) @ weights[name]).reshape(s.shape) for name in ("key", "value"))
    share = q @ k.transpose(0, 2, 1)
    share += np.where(AHEAD, HIDDEN, weights["near"][np.maximum(DISTANCE, 0)])
    share[begins, :, :BLOCK] = HIDDEN
    share -= share.max(axis=2, keepdims=True)
    np.exp(share, out=share)
    share /= (share @ ones[0])[:, :, None]
    hidden = share @ v
    hidden += e
    np.maximum(hidden, 0, out=hidden)

    known = np.flatnonzero(target >= 0)
    logits = flat(hidden) @ weights["out"]
    logits += prior.classes[seen[:, BLOCK:].reshape(-1)]
    logits += weights["bias"]
    np.minimum(logits, 80, out=logits)  # the largest exponent that stays finite
    chosen = logits[known, target[known]]
    d_logits = np.exp(logits, out=logits)
    total = d_logits @ ones[1]
    loss = float((np.log(total[known]) - chosen).mean())
    d_logits *= ((target >= 0) / (total * len(known))).astype(np.float32)[:, None]
    d_logits[known, target[known]] -= np.float32(1 / len(known))

    d_hidden = (d_logits @ weights["out"].T).reshape(hidden.shape)
    d_hidden *= hidden > 0
    d_scores = d_hidden @ v.transpose(0, 2, 1)
    d_scores -= ((share * d_scores) @ ones[0])[:, :, None]
    d_scores *= share
    d_q, d_k, d_v = (flat(x) for x in (d_scores @ k, d_scores.transpose(0, 2, 1) @ q, share.transpose(0, 2, 1) @ d_hidden))
    d_s = (d_k @ weights["key"].T + d_v @ weights["value"].T).reshape(s.shape)
    # Each window of keys ends with the queries' own block.
    d_s[:, BLOCK:] += d_hidden + (d_q @ weights["query"].T).reshape(e.shape)
    places = seen.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    embed = np.bincount(places.reshape(-1), d_s.reshape(-1), SLOTS * WIDTH).astype(np.float32).reshape(SLOTS, WIDTH)
    near = np.bincount(DISTANCE[~AHEAD], d_scores.sum(axis=0)[~AHEAD], 2 * BLOCK)
    return loss, {
        "embed": embed, "query": flat(e).T @ d_q, "key": flat(s).T @ d_k, "value": flat(s).T @ d_v,
        "near": near.astype(np.float32), "out": flat(hidden).T @ d_logits, "bias": d_logits.sum(axis=0)}


def train(weights: dict[str, np.ndarray], words: Vocabulary, prior: Prior, ids: np.ndarray, bounds: np.ndarray,
          start_id: int, rate: float = 0.015, batch: int = 128, seed: int = 0) -> dict[str, np.ndarray]:
    """One pass of Adam over the texts, in steps of blocks in random order."""
    before, begins, place = blocks(ids, bounds, start_id)
    slots = words.slot[before]
    seen = np.concatenate([np.roll(slots, 1, axis=0), slots], axis=1)
    target = np.full(begins.size * BLOCK, -1)
    target[place] = words.group[words.slot[ids]]
    target = target.reshape(-1, BLOCK)
    weights = {name: value.copy() for name, value in weights.items()}
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    order = np.random.default_rng(seed).permutation(len(seen))
    steps = -(-len(order) // batch)
    for step in range(1, steps + 1):
        part = order[(step - 1) * batch:step * batch]
        _, slopes = gradients(weights, seen[part], begins[part], target[part].reshape(-1), prior)
        pace = rate * (1 - (step - 1) / steps)
        for name, slope in slopes.items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope * slope - square[name])
            weights[name] -= pace * (mean[name] / (1 - 0.9 ** step)) / (
                np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return weights
