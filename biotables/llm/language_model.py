"""A hidden Markov language model, trained by Baum-Welch over all partitions.

Words are the observations.  A state emits a class of words, and the class
emits the word in proportion to its count.  The most frequent words are classes
of their own; all others share a fixed number of classes by their hash.  So the
model that tasks need has a fixed size, while the word counts grow with the
corpus and stay distributed.

The log probability of a text is then that of its sequence of classes, from the
scaled forward recursion, plus that of each word within its class.  Unknown
words are one more word, with count zero, in each shared class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import hash_sample, id_and_text, lower_words, written

STATES = 6
FREQUENT = 1 << 15  # words that are classes of their own
SHARED = 1 << 12  # classes for all other words
REMEMBERED = 1 << 18  # words whose counts every task knows; the others are joined
PASSES = 2
STRETCH = 512  # a longer text is learnt in stretches of so many words
# The first guess at the states is fitted on so many short texts, so long at most.
SAMPLE_TEXTS, SAMPLE_WORDS = 1000, 400
HELD_OUT = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 7 = 2"
END = b" "  # no word holds white space, so this marks the end of a text
BATCH_TOKENS = 200_000


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words and of its end."""
    words = [*lower_words(text), END]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


@dataclass
class Model:
    """Probabilities of the states, and the counts that every task knows."""

    words: np.ndarray  # sorted hashes of the most frequent words, with their counts
    counts: np.ndarray
    word_class: np.ndarray
    class_sizes: np.ndarray  # per class: the counts of its words, each plus one
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class x state

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, count) of each word; the count is 0 where it is not remembered."""
        shared = FREQUENT + (hashes & (SHARED - 1))
        if not len(self.words):
            return shared, np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        return np.where(found, self.word_class[at], shared), np.where(found, self.counts[at], 0)


def batches_by_length(sequences: list[np.ndarray]) -> Iterator[list[int]]:
    """Indices of sequences, longest first, in batches of a bounded number of tokens."""
    batch, tokens = [], 0
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        batch.append(i)
        tokens += len(sequences[i])
        if tokens >= BATCH_TOKENS:
            yield batch
            batch, tokens = [], 0
    if batch:
        yield batch


def _steps(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of sequences (longest first) by place: all first, then all second, ...

    Returns the tokens, the first index of each place, and each one's sequence.
    """
    lengths = np.array([len(s) for s in sequences])
    place = np.concatenate([np.arange(n) for n in lengths])
    owner = np.repeat(np.arange(len(sequences)), lengths)
    order = np.argsort(place, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(place))])
    return np.concatenate(sequences)[order], starts, owner[order]


def forward(model: Model, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward probabilities (token x state) and the scale of each token."""
    alpha = model.emit[tokens]
    scale = np.empty(len(tokens))
    for t in range(len(starts) - 1):
        now = slice(starts[t], starts[t + 1])
        # Sequences run out from the last on, so the first ones go on in order.
        before = alpha[starts[t - 1] : starts[t - 1] + starts[t + 1] - starts[t]] @ model.move if t else model.start
        alpha[now] *= before
        scale[now] = alpha[now].sum(axis=1)
        alpha[now] /= scale[now, None]
    return alpha, scale


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over some sequences."""
    first, moves = np.zeros(len(model.start)), np.zeros_like(model.move)
    emitted = np.zeros_like(model.emit)
    for batch in batches_by_length(sequences):
        tokens, starts, _ = _steps([sequences[i] for i in batch])
        alpha, scale = forward(model, tokens, starts)
        beta = np.ones_like(alpha)
        for t in range(len(starts) - 2, 0, -1):
            n = starts[t + 1] - starts[t]
            ahead = beta[starts[t] : starts[t + 1]] * model.emit[tokens[starts[t] : starts[t + 1]]]
            ahead /= scale[starts[t] : starts[t + 1], None]
            here = slice(starts[t - 1], starts[t - 1] + n)
            moves += alpha[here].T @ ahead * model.move
            beta[here] = ahead @ model.move.T
        alpha *= beta
        first += alpha[: starts[1]].sum(axis=0)
        for state in range(len(first)):
            emitted[:, state] += np.bincount(tokens, weights=alpha[:, state], minlength=len(emitted))
    return first, moves, emitted


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) over stored arrays of word hashes, summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(batch["words"].flatten().to_numpy(), return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(counts)], names=["word", "count"])

    counted = texts.select("words").mapInArrow(count, "word long, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def _reestimated(model: Model, first: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
    """Model from expected counts; the classes' own sizes keep all of them possible."""
    usual = model.class_sizes[:, None] / model.class_sizes.sum()
    emit = emitted + usual * max(1.0, 0.01 * emitted.sum() / len(first))
    start, move = first + 1e-3, moves + 1e-3
    return replace(
        model,
        start=start / start.sum(),
        move=move / move.sum(axis=1, keepdims=True),
        emit=emit / emit.sum(axis=0),
    )


def most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """The most frequent words, in order, ``most`` at the most.

    Counts are put into steps of one percent, and whole steps are taken from the
    top, so no task has to sort all words.
    """
    step = F.floor(F.log(F.col("count").cast("double")) * 100)
    taken, lowest = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > most:
            break
        lowest = row["step"]
    chosen = counts.filter(step >= lowest) if lowest is not None else counts.limit(0)
    return chosen.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def first_model(counts: DataFrame, training: DataFrame, states: int) -> Model:
    """Class sizes from all counts; a first guess at the states from a bounded sample."""
    top = most_frequent(counts, REMEMBERED)
    words, numbers = top["word"].to_numpy(), top["count"].to_numpy()
    own = np.arange(len(words)) < FREQUENT
    classes = np.where(own, np.arange(len(words)), FREQUENT + (words & (SHARED - 1)))
    sizes = np.ones(FREQUENT + SHARED)  # one for the unknown word
    for r in counts.groupBy(F.expr(f"CAST(word & {SHARED - 1} AS int)").alias("c")).agg(F.sum(F.col("count") + 1).alias("n")).collect():
        sizes[FREQUENT + r["c"]] += r["n"]
    np.subtract.at(sizes, FREQUENT + (words[own] & (SHARED - 1)), numbers[own] + 1)
    sizes[: own.sum()] = numbers[own]
    order = np.argsort(words)
    noise = np.random.default_rng(1).uniform(0.2, 1.8, (len(sizes), states))
    emit = sizes[:, None] * noise
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = Model(words[order], numbers[order], classes[order], sizes, np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    short = training.filter(F.size("words").between(20, SAMPLE_WORDS)).select("words")
    sample = hash_sample(short, F.xxhash64("words"), SAMPLE_TEXTS, training.count()).toArrow()["words"]
    sequences = [model.look_up(np.asarray(w.values))[0] for w in sample]
    for _ in range(10 if sequences else 0):
        model = _reestimated(model, *expected_counts(model, sequences))
    return model


def trained(training: DataFrame, model: Model, passes: int) -> Model:
    """Baum-Welch: every pass sums expected counts over all training texts.

    Tasks return their sums by class, which Spark adds up, so the driver
    receives one row for each class, however large the corpus is.
    """
    states = len(model.start)
    names = [f"s{i}" for i in range(states)]
    schema = "row long, " + ", ".join(f"{n} double" for n in names)
    for _ in range(passes):

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((1 + states + len(model.emit), states))
            for batch in batches:
                classes = (model.look_up(np.asarray(w.values))[0] for w in batch["words"])
                stretches = [c[at : at + STRETCH] for c in classes for at in range(0, len(c), STRETCH)]
                first, moves, emitted = expected_counts(model, stretches)
                sums[0] += first
                sums[1 : 1 + states] += moves
                sums[1 + states :] += emitted
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch([pa.array(used), *(pa.array(c) for c in sums[used].T)], names=["row", *names])

        total = training.select("words").mapInArrow(count, schema).groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        sums = np.zeros((1 + states + len(model.emit), states))
        sums[total["row"].to_numpy()] = np.stack([total[n].to_numpy() for n in names], axis=1)
        model = _reestimated(model, sums[0], sums[1 : 1 + states], sums[1 + states :])
    return model


SCORED = "row_key long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, rare array<long>"


def class_scores(texts: DataFrame, model: Model) -> DataFrame:
    """Per text: its probability but for the counts of rare words, which are listed.

    ``logs`` is the sum of log10(count + 1) over the remembered words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.asarray(w.values) for w in batch["words"]]
            found = [model.look_up(h) for h in hashes]
            total = np.zeros(len(hashes))
            for some in batches_by_length(hashes):
                tokens, starts, owner = _steps([found[i][0] for i in some])
                scale = np.log10(forward(model, tokens, starts)[1])
                total[some] += np.bincount(owner, weights=scale, minlength=len(some))
            known, logs, rare = [], [], []
            for i, (h, (classes, counts)) in enumerate(zip(hashes, found)):
                within = np.log10(counts + 1.0)
                shared = classes >= FREQUENT
                total[i] += within[shared].sum() - np.log10(model.class_sizes[classes[shared]]).sum()
                known.append(np.count_nonzero(counts))
                logs.append(within.sum())
                rare.append(h[counts == 0])
            columns = [batch["row_key"], batch["doc_id"], batch["held_out"], pa.array([len(h) for h in hashes], pa.int64()), pa.array(known, pa.int64()), pa.array(logs, pa.float64()), pa.array(total), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=[c.split()[0] for c in SCORED.split(", ")])

    return texts.mapInArrow(score, SCORED)


def score_texts(docs: DataFrame, states: int = STATES, passes: int = PASSES, held_out: str = HELD_OUT) -> DataFrame:
    """Log10 probability of every text under a model trained on those not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score); ``base_score`` is that of single words with add-one smoothing.  The
    end of a text counts as a token, so null and empty texts have one.  Repeated
    rows are scored, and learnt from, as often as they occur.
    """
    source = id_and_text(docs)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            words = [word_hashes(t.as_py()) for t in batch["text"]]
            ends = np.cumsum([0, *map(len, words)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(words) if words else [], pa.int64()))
            keys = pa.array(range(key, key + len(words)), pa.int64())
            key += len(words)
            yield pa.record_batch([keys, batch["doc_id"], batch["held_out"], lists], names=["row_key", "doc_id", "held_out", "words"])

    marked = source.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    texts = written(marked.mapInArrow(hashed, "row_key long, doc_id long, held_out boolean, words array<long>"), "word-sequences")
    training = texts.filter("NOT held_out")
    counts = written(word_counts(training), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = trained(training, first_model(counts, training, states), passes)

    scored = written(class_scores(texts, model), "class-scores")
    rare = (
        scored.select("row_key", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row_key")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    )
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"),
    )
