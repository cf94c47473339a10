"""Quality classifier by co-training on two views of a document.

One view sees which words a text holds, the other its metadata and layout.
Each is first fitted on a bounded sample of labelled documents.  Then, over some
rounds, both learn from all documents: each view labels the unlabelled ones that
it is sure of for the other.  Tasks sum up the slopes of both losses, so a few
hundred numbers reach the driver, however many documents there are.  The two
scores are weighed against each other on labelled documents that neither view
was fitted on, and all documents are scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import doc_text, hash_sample, packed_rows, written
from biotables.session import ship_package

LABELLED = 15_000  # documents to choose words and fit the first weights on, at most
WORDS = 384  # words that the text view looks for
ROUNDS = 3  # of exchanged labels
STEPS = 3  # towards the best weights in each round
LENT = 0.2  # most weight of all lent labels of a class, against its given ones
SURE = 0.97
SURPRISE = 20.0  # chi-square that a word must reach; many thousands are tried

# ASCII letters in lower case, other ASCII characters as spaces, all else as it is.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BUCKETS = 16  # for languages, and as many for sources


STEM = 7  # bytes


def words_in(text: str) -> set[bytes]:
    """Distinct words of a text, and the stems of the longer ones, ending in ``*``."""
    words = set(text.encode("utf-8", "replace").translate(LETTERS).split())
    return words | {w[:STEM] + b"*" for w in words if len(w) > STEM}


def layout(text: str, lang: str | None, source: str | None) -> list[float]:
    """Metadata view: language, source, length and the look of the page."""
    data = text.encode("utf-8", "replace")
    n = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, tokens = max(1, len(data)), data.split()
    upper, lower, digits = n[65:91].sum(), n[97:123].sum(), n[48:58].sum()
    spaces, plain = n[32] + n[10], n[[33, 39, 44, 46, 63]].sum()
    marks = n[33:127].sum() - upper - lower - digits - plain
    shares = [upper / size, digits / size, spaces / size, plain / size, n[33] / size, marks / size]
    kinds = len(set(tokens)) / max(1, len(tokens))
    row = [np.log1p(len(data)), np.log1p(n[10]), kinds, kinds * np.log1p(len(tokens)), *(np.sqrt(s) for s in shares), float(marks > 0.02 * size)]
    hot = [0.0] * (2 * BUCKETS)
    hot[zlib.crc32((lang or "").encode()) % BUCKETS] = hot[BUCKETS + zlib.crc32((source or "").encode()) % BUCKETS] = 1.0
    return [*map(float, row), *hot]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def penalties(weights: int, ridge: float = 0.1) -> np.ndarray:
    """Ridge penalty of each weight; the last one, of the constant, is nearly free."""
    return np.append(np.full(weights - 1, ridge), 1e-3)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant."""
    x = with_constant(x)
    weights = np.zeros(x.shape[1])
    penalty = penalties(len(weights), ridge)
    for _ in range(12):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Classifier:
    """Two views and how to weigh their scores; without weights all is kept."""

    words: dict[bytes, int]
    text: np.ndarray | None = None
    page: np.ndarray | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    blend: np.ndarray | None = None

    def text_view(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)))
        for row, text in zip(x, texts):
            row[[self.words[w] for w in words_in(text) & self.words.keys()]] = 1
        return x

    def scores(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Columns: both views' log odds, the lower one, and the probability of a good page."""
        logits = np.stack([text @ self.text[:-1] + self.text[-1], page @ self.page[:-1] + self.page[-1]], axis=1)
        logits = np.clip(logits, -12, 12)
        # A page can be bad in one view only, so the lower of both counts as well.
        joint = np.column_stack([logits, logits.min(axis=1)])
        return np.column_stack([joint, sigmoid(joint @ self.blend[:-1] + self.blend[-1])])


def choose_words(sample: DataFrame, words: int) -> list[bytes]:
    """Words whose presence tells good from bad documents best, by chi-square."""

    @F.arrow_udf("array<binary>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array((list(words_in(t.as_py())) for t in texts), pa.list_(pa.binary()))

    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0))).first()
    share = good / max(n, 1)
    seen = sample.select("good", F.explode(distinct("text")).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("good").alias("k"))
    surprise = F.pow(F.col("k") - F.col("n") * share, 2) / (F.col("n") * max(share * (1 - share), 1e-9))
    top = seen.withColumn("s", surprise).filter(F.col("s") >= SURPRISE).orderBy(F.desc("s"), "word").limit(words).collect()
    return [bytes(r["word"]) for r in top]


def word_matrix(words: pa.Array, n_words: int) -> np.ndarray:
    """Documents x words, 1 where a document holds the word."""
    x = np.zeros((len(words), n_words))
    x[np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy())), words.flatten().to_numpy()] = 1
    return x


def slopes(features: DataFrame, model: Classifier, lenders: list[np.ndarray]) -> np.ndarray:
    """Slopes of both views' losses, summed over all documents.

    A document without a label takes the one that the other view, with the weights
    ``lenders``, is sure of; if it is sure of none, the document is left out.
    Indexed by view, then by label (bad, good), then by whether it was lent; the last
    number in each row is that of documents.
    """
    views = [model.text, model.page]
    size = max(map(len, views)) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, 2, size))
        for batch in batches:
            good = batch["good"].cast(pa.float64()).to_numpy(zero_copy_only=False)
            page = batch["page"].flatten().to_numpy().reshape(len(good), -1)
            xs = [with_constant(word_matrix(batch["words"], len(model.words))), with_constant((page - model.centre) / model.spread)]
            sure_of = [sigmoid(x @ w) for x, w in zip(xs, lenders)]
            given = ~np.isnan(good)
            for view, (x, weights) in enumerate(zip(xs, views)):
                other = sure_of[1 - view]
                label = np.where(given, good, other > 0.5)
                gap = sigmoid(x @ weights) - label
                lent = ~given & (np.maximum(other, 1 - other) > SURE)
                for kind in (0, 1):
                    for source, rows in enumerate((given & (label == kind), lent & (label == kind))):
                        sums[view, kind, source, : len(weights)] += gap[rows] @ x[rows]
                        sums[view, kind, source, -1] += rows.sum()
        yield pa.record_batch([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], names=["at", "value"])

    total = features.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(8 * size)
    sums[total["at"].to_numpy()] = total["value"].to_numpy()
    return sums.reshape(2, 2, 2, size)


def exchange_labels(features: DataFrame, model: Classifier, samples: list[np.ndarray], rounds: int) -> Classifier:
    """Let both views learn from all documents, and from each other.

    Slopes come from all documents.  The curvature comes from the labelled
    ``samples`` of both views; it is the most that a logistic loss can have, so no
    step goes too far.  The lent labels of a class weigh at most ``LENT`` times as much
    as its given ones, so they neither outvote those nor change the balance.
    """
    curves = [x.T @ x / (4 * len(x)) for x in map(with_constant, samples)]
    for _ in range(rounds):
        lenders = [model.text, model.page]
        for _ in range(STEPS):
            moved = []
            for curve, weights, sums in zip(curves, (model.text, model.page), slopes(features, model, lenders)):
                total = sum(given + min(1.0, LENT * given[-1] / max(lent[-1], 1.0)) * lent for given, lent in sums)
                penalty = penalties(len(weights))
                slope = total[: len(weights)] + penalty * weights
                moved.append(weights - np.linalg.solve(curve * total[-1] + np.diag(penalty), slope))
            model = replace(model, text=moved[0], page=moved[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> Classifier:
    """Fit both views; a good document has quality 1 and is not toxic."""
    marks = labels.filter("quality IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min((F.col("quality") == 1).cast("int") * (F.col("toxic") == 0).cast("int")).alias("good"))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["lang"].cast("string").alias("lang"), docs["source"].cast("string").alias("source"), doc_text(docs).alias("text"))
    known = written(rows.select("doc_id").join(marks, "doc_id").dropDuplicates(["doc_id"]), "labelled-ids")
    chosen = hash_sample(known, F.xxhash64("doc_id"), LABELLED, known.count())
    # At most LABELLED short rows.
    sample = written(rows.join(F.broadcast(written(chosen, "sample-ids")), "doc_id"), "quality-sample")
    words = choose_words(sample, WORDS)
    model = Classifier({w: i for i, w in enumerate(words)})

    @F.arrow_udf("struct<words: array<int>, page: array<double>>")
    def views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        found = [
            {"words": [model.words[w] for w in words_in(t) & model.words.keys()], "page": layout(t, lang, source)}
            for t, lang, source in zip(texts.to_pylist(), langs.to_pylist(), sources.to_pylist())
        ]
        return pa.array(found, pa.struct([("words", pa.list_(pa.int32())), ("page", pa.list_(pa.float64()))]))

    to_weigh = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3  # the views on
    seen = sample.select("doc_id", "good", to_weigh.alias("held"), views("text", "lang", "source").alias("v")).select("doc_id", "good", "held", "v.*").orderBy("doc_id").toArrow().combine_chunks()
    y, held = seen["good"].to_numpy().astype(float), seen["held"].to_numpy()
    if min(np.count_nonzero(held), np.count_nonzero(~held)) < 3 or len(set(y[~held])) < 2:
        return model
    text = word_matrix(seen["words"].combine_chunks(), len(words))
    page = np.stack(seen["page"].to_numpy())
    model.centre, model.spread = page.mean(axis=0), page.std(axis=0) + 1e-3
    page = (page - model.centre) / model.spread
    model.text, model.page = (fit_logistic(x[~held], y[~held]) for x in (text, page))
    features = (
        rows.select("doc_id", views("text", "lang", "source").alias("v"))
        .select("doc_id", "v.*")
        .join(marks, "doc_id", "left")
        .filter(F.col("good").isNull() | ~to_weigh)
        .select("good", "words", "page")
    )
    model = exchange_labels(written(features, "quality-features"), model, [text[~held], page[~held]], rounds)
    model.blend = np.array([0.0, 0.0, 1.0, 0.0])
    model.blend = fit_logistic(model.scores(text[held], page[held])[:, :3], y[held], ridge=0.1)
    return model


def score(model: Classifier, text: Column, lang: Column, source: Column) -> Column:
    """Struct (text_score, page_score, score, keep) of a document."""
    kind = pa.struct([("text_score", pa.float64()), ("page_score", pa.float64()), ("score", pa.float64()), ("keep", pa.bool_())])

    @F.arrow_udf("struct<text_score: double, page_score: double, score: double, keep: boolean>")
    def scores(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        if model.blend is None:
            return pa.array([{"keep": True}] * len(texts), kind)
        out = []
        for at in range(0, len(texts), 512):
            some = texts[at : at + 512].to_pylist()
            meta = zip(some, langs[at : at + 512].to_pylist(), sources[at : at + 512].to_pylist())
            page = (np.array([layout(*m) for m in meta]) - model.centre) / model.spread
            found = model.scores(model.text_view(some), page)
            found[:, :2] = sigmoid(found[:, :2])
            out += [dict(zip(("text_score", "page_score", "score", "keep"), (*map(float, r[[0, 1, 3]]), bool(r[3] >= 0.5)))) for r in found]
        return pa.array(out, kind)

    return scores(text, lang, source)


def scored_rows(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(row, doc_id, text_score, page_score, score, keep) of every row of ``docs``.

    Null texts count as empty, null languages and sources as one more value.
    Without labels of both kinds nothing can be learnt: all is kept, with null scores.
    """
    ship_package(docs.sparkSession)
    model = fit(docs, labels, rounds)
    marked = packed_rows(docs).withColumn(
        "s", score(model, F.col("text"), F.col("row.lang").cast("string"), F.col("row.source").cast("string"))
    )
    return marked.select("row", "doc_id", "s.*")


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the classifier keeps."""
    return scored_rows(docs, labels).filter("keep").select("row.*")
