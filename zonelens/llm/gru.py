"""A gated recurrent network over word symbols, with a class-factored softmax.

The output is split into classes. A symbol below ``FREQUENT`` is a word of its
own: its class comes first, then the word among the class's members. Every
higher symbol stands for a whole class of rare words. Texts run side by side in
lanes, one after the other, in windows of a few steps; the state passes from
window to window and starts afresh with each text, so a text of any length is
read whole.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
MEMBERS = 64
FREQUENT = 1_024
RARE_CLASSES = 48
CLASSES = FREQUENT // MEMBERS + RARE_CLASSES
START = FREQUENT + RARE_CLASSES  # only read, never predicted

SHAPES = {
    "read": (3, START + 1, HIDDEN), "carry": (3, HIDDEN, HIDDEN),  # keep gate, use gate, fresh state
    "class": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
    "member": (FREQUENT // MEMBERS, HIDDEN, MEMBERS), "member_bias": (FREQUENT // MEMBERS, MEMBERS),
}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())

SCORING_LANES, TRAINING_LANES = 512, 256
SCORING_STEPS, TRAINING_STEPS = 8, 16


def parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of a flat parameter (or gradient) vector."""
    cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {name: v.reshape(s) for (name, s), v in zip(SHAPES.items(), np.split(flat, cuts))}


def starting_point(counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """Small random weights, and biases that give each symbol its share of ``counts``."""
    flat = np.random.default_rng(seed).normal(0, 0.1, SIZE).astype(np.float32)
    p, known = parts(flat), counts[:START] + 0.01
    members = known[:FREQUENT].reshape(-1, MEMBERS)
    p["class_bias"][:] = np.log(np.concatenate((members.sum(axis=1), known[FREQUENT:])) / known.sum())
    p["member_bias"][:] = np.log(members / members.sum(axis=1, keepdims=True))
    return flat


def lanes(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Inputs and targets as (step, lane) arrays, and each text's first (step, lane).

    Texts go to the shortest lane, longest first. Unused places have target -1.
    Lanes are fewer where one text is so long that they would stay mostly empty."""
    total, longest = sum(map(len, texts)), max(map(len, texts))
    width = max(1, min(width, len(texts), 4 * total // longest))
    shortest, places = [(0, lane) for lane in range(width)], [(0, 0)] * len(texts)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        step, lane = shortest[0]
        places[i] = (step, lane)
        heapq.heapreplace(shortest, (step + len(texts[i]), lane))
    order = {lane: place for place, (_, lane) in enumerate(sorted(shortest, key=lambda s: -s[0]))}
    places = [(step, order[lane]) for step, lane in places]
    targets = np.full((max(shortest)[0], width), -1, np.int32)
    for text, (step, lane) in zip(texts, places):
        targets[step : step + len(text), lane] = text
    inputs = np.full_like(targets, START)
    inputs[1:] = targets[:-1]
    for step, lane in places:
        inputs[step, lane] = START
    inputs[inputs < 0] = START
    return inputs, targets, places


def _log_totals(logits: np.ndarray) -> np.ndarray:
    return np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))


def _steps(p: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states after each of the inputs, given the state before them."""
    states = np.empty((*inputs.shape, HIDDEN), np.float32)
    first = inputs == START
    for t, symbols in enumerate(inputs):
        before = np.where(first[t][:, None], np.float32(0), state) if first[t].any() else state
        read, carried = p["read"].take(symbols, axis=1), before @ p["carry"]
        gates = read[:2] + carried[:2]
        np.tanh(gates, out=gates)  # sigmoid(2x) is (1 + tanh(x)) / 2
        gates += 1
        gates *= np.float32(0.5)
        keep, use = gates
        fresh = np.tanh(read[2] + use * carried[2])
        state = np.add(fresh, keep * (before - fresh), out=states[t])
        if trace is not None:
            trace.append((before, keep, use, fresh, carried[2]))
    return states


def _by_class(targets: np.ndarray):
    """(class, places) for the frequent words among the targets."""
    classes = np.where(targets < FREQUENT, targets // MEMBERS, FREQUENT // MEMBERS)
    order = np.argsort(classes, kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(FREQUENT // MEMBERS + 1))
    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            yield number, order[a:b]


def _class_of(targets: np.ndarray) -> np.ndarray:
    return np.where(targets < FREQUENT, targets // MEMBERS, targets - FREQUENT + FREQUENT // MEMBERS)


def log_likelihoods(flat: np.ndarray, texts: list[np.ndarray], prior: np.ndarray, share: float) -> np.ndarray:
    """The natural log probability of each whole text (an array of symbols, not empty).

    ``share`` of every step's probability comes from ``prior``, a fixed
    distribution over the symbols, and the rest from the network."""
    if not texts:
        return np.empty(0)
    p, prior = parts(flat), np.append(prior, 1).astype(np.float32)  # the last for unused places
    inputs, targets, places = lanes(texts, SCORING_LANES)
    scores = np.zeros(targets.shape, np.float32)
    state = np.zeros((targets.shape[1], HIDDEN), np.float32)
    for at in range(0, len(targets), SCORING_STEPS):
        live = int((targets[at] >= 0).sum())  # lanes stand longest first
        wanted = targets[at : at + SCORING_STEPS, :live]
        states = _steps(p, inputs[at : at + SCORING_STEPS, :live], state[:live])
        state = states[-1]
        rows, wanted = states.reshape(-1, HIDDEN), wanted.ravel()
        logits = rows @ p["class"] + p["class_bias"]
        found = logits[np.arange(len(rows)), _class_of(np.maximum(wanted, 0))]
        found -= _log_totals(logits)
        for number, i in _by_class(np.where(wanted < 0, START, wanted)):
            logits = rows.take(i, axis=0) @ p["member"][number] + p["member_bias"][number]
            found[i] += logits[np.arange(len(i)), wanted[i] % MEMBERS]
            found[i] -= _log_totals(logits)
        found = np.log(np.exp(found) * np.float32(1 - share) + np.float32(share) * prior[wanted])
        scores[at : at + SCORING_STEPS, :live] = np.where(wanted < 0, 0, found).reshape(-1, live)
    return np.array([scores[step : step + len(t), lane].sum(dtype=np.float64) for t, (step, lane) in zip(texts, places)])


def _gradient(p: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, state: np.ndarray,
              slope: np.ndarray) -> np.ndarray:
    """Add the loss gradient of one window to ``slope``; gives the state after it.

    Back-propagation is truncated at the window's start."""
    g, trace = parts(slope), []
    states = _steps(p, inputs, state, trace)
    wanted, rows = targets.ravel(), states.reshape(-1, HIDDEN)
    known = np.flatnonzero(wanted >= 0)
    wanted, used = wanted[known], rows.take(known, axis=0)
    scale = np.float32(1 / max(1, len(known)))

    def softmax_slope(logits: np.ndarray, answers: np.ndarray) -> np.ndarray:
        share = np.exp(logits, out=logits)
        share *= (scale / (share @ np.ones(share.shape[1], np.float32)))[:, None]
        share[np.arange(len(answers)), answers] -= scale
        return share

    off = softmax_slope(used @ p["class"] + p["class_bias"], _class_of(wanted))
    g["class"] += used.T @ off
    g["class_bias"] += off.sum(axis=0)
    back = off @ p["class"].T
    for number, i in _by_class(wanted):
        own = used.take(i, axis=0)
        off = softmax_slope(own @ p["member"][number] + p["member_bias"][number], wanted[i] % MEMBERS)
        g["member"][number] += own.T @ off
        g["member_bias"][number] += off.sum(axis=0)
        back[i] += off @ p["member"][number].T
    from_output = np.zeros_like(rows)
    from_output[known] = back
    from_output = from_output.reshape(states.shape)

    later = np.zeros_like(state)
    to_read = np.empty((3, *inputs.shape, HIDDEN), np.float32)
    to_carry = np.empty_like(to_read)
    back_carry = np.ascontiguousarray(p["carry"].transpose(0, 2, 1))
    for t in range(len(inputs) - 1, -1, -1):
        before, keep, use, fresh, carried = trace[t]
        d = from_output[t] + later
        d_keep = d * keep
        d_fresh = (d - d_keep) * (1 - fresh * fresh)
        d_use = d_fresh * use
        to_carry[0, t] = 2 * d_keep * (1 - keep) * (before - fresh)
        to_carry[1, t] = 2 * d_use * (1 - use) * carried
        to_carry[2, t] = d_use
        to_read[2, t] = d_fresh
        later = d_keep + (to_carry[:, t] @ back_carry).sum(axis=0)
        if (first := inputs[t] == START).any():
            later[first] = 0
    to_read[:2] = to_carry[:2]
    befores = np.stack([step[0] for step in trace]).reshape(-1, HIDDEN)
    g["carry"] += befores.T @ to_carry.reshape(3, -1, HIDDEN)
    symbols = inputs.ravel()
    order = np.argsort(symbols, kind="stable")
    firsts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    sums = np.add.reduceat(to_read.reshape(3, -1, HIDDEN).take(order, axis=1), firsts, axis=1)
    g["read"][:, symbols[order[firsts]]] += sums
    return states[-1]


class Learner:
    """Trains a parameter vector by truncated back-propagation and Adam."""

    def __init__(self, flat: np.ndarray, rate: float):
        self.flat, self.rate, self.updates, self.tokens = flat.copy(), np.float32(rate), 0, 0
        self.mean, self.square = np.zeros_like(flat), np.zeros_like(flat)

    def learn(self, texts: list[np.ndarray]) -> None:
        if not texts:
            return
        inputs, targets, _ = lanes(texts, TRAINING_LANES)
        state, p = np.zeros((targets.shape[1], HIDDEN), np.float32), parts(self.flat)
        for at in range(0, len(targets), TRAINING_STEPS):
            live = int((targets[at] >= 0).sum())
            slope = np.zeros_like(self.flat)
            window = slice(at, at + TRAINING_STEPS)
            state = _gradient(p, inputs[window, :live], targets[window, :live], state[:live], slope)
            self._update(slope)
        self.tokens += sum(map(len, texts))

    def _update(self, slope: np.ndarray) -> None:
        self.updates += 1
        norm = float(np.sqrt(slope @ slope))
        if norm > 1:
            slope /= np.float32(norm)
        self.mean += np.float32(0.1) * (slope - self.mean)
        self.square += np.float32(0.01) * (slope * slope - self.square)
        unbiased = np.float32(np.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates))
        self.flat -= self.rate * unbiased * self.mean / (np.sqrt(self.square) + np.float32(1e-8))
