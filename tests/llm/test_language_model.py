"""Language model: exact likelihoods, and a gain over single words on held-out texts."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np

from biotables.llm import language_model as L
from tests.llm.texts import ODD_TEXTS, documents


def small_model(states=3, classes=4):
    rng = np.random.default_rng(2)
    emit, move, start = rng.random((classes, states)), rng.random((states, states)), rng.random(states)
    empty = np.zeros(0, np.int64)
    return L.Model(empty, empty, empty, np.ones(classes), start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def paths(model, sequence):
    """Probability of each path of states along a sequence."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]]
        for a, b in zip(path, path[1:]):
            p *= model.move[a, b]
        for state, token in zip(path, sequence):
            p *= model.emit[token, state]
        yield path, p


def test_likelihood_and_counts_equal_all_paths():
    model = small_model()
    sequences = [np.array(s) for s in ([0, 1, 2, 3, 1], [3, 3], [2], [1, 0, 2, 2, 0])]
    order = next(L.batches_by_length(sequences))
    tokens, starts, owner = L._steps([sequences[i] for i in order])
    logs = np.bincount(owner, weights=np.log(L.forward(model, tokens, starts)[1]))
    assert np.allclose(logs, [math.log(sum(p for _, p in paths(model, sequences[i]))) for i in order])
    first, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s in sequences:
        total = sum(p for _, p in paths(model, s))
        for path, p in paths(model, s):
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for state, token in zip(path, s):
                emitted[token, state] += p / total
    for got, want in zip(L.expected_counts(model, sequences), (first, moves, emitted)):
        assert np.allclose(got, want)


def test_scores(spark):
    rng = random.Random(4)
    tongues = [[f"{t}{i}" for i in range(80)] for t in ("ka", "lo", "mi")]  # made-up languages
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(tongues[i % 3], k=60)) + f" rare{i}" for i in range(300))]
    rows = L.score_texts(documents(spark, texts), states=3).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), abs_tol=1e-6)
        assert r.score < 0
    assert len(rows) == len(texts)
    fresh = [r for r in rows if r.held_out and r.n_tokens > 50 and r.n_tokens < 100]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh) + 10 * len(fresh)


def test_empty_repeated_and_null_rows(spark):
    assert L.score_texts(documents(spark, [])).count() == 0
    rows = [(3, "a b", None, None, None), (3, "a b", None, None, None), (None, None, None, None, None)]
    got = L.score_texts(documents(spark, rows)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3]
    assert {r.train_tokens for r in got} == {7}
