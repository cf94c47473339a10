"""Words grouped with their more frequent spelling.

One inserted, deleted or replaced letter changes the multiset of a word's letters in
one or two places.  Seen as a binary vector with a place for the first ``a``, the
second ``a`` and so on, words one edit apart have vectors at Hamming distance one
(lengths differ) or two (lengths are equal).  The places are dealt to a few parts.
Vectors at distance ``d`` agree in all parts but ``d``, so a signature is made for
every choice of parts to leave out, and only words with an equal signature are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import doc_text, written

# Parts that the places of the letter vectors are dealt to.
PARTS = 6
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """(word, n) of the words of ``docs``: runs of Latin letters, A-Z in lower case."""
    typed = docs.select(F.explode(F.regexp_extract_all(doc_text(docs), F.lit(WORD), F.lit(0))).alias("typed"))
    return (
        typed.filter(F.length("typed") >= min_chars)
        .groupBy("typed")
        .count()
        .groupBy(F.translate("typed", UPPER, LOWER).alias("word"))
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _part_hashes(word: Column) -> Column:
    """For each part, a hash of the places in it that the word's letters fill."""
    letters = F.array_sort(F.split(word, ""))
    places = F.transform(letters, lambda c, i: F.xxhash64(c, i - F.array_position(letters, c)))
    return F.transform(
        F.sequence(F.lit(0), F.lit(PARTS - 1)),
        lambda part: F.aggregate(
            F.filter(places, lambda p: F.pmod(p, F.lit(PARTS)) == part), F.lit(0).cast("long"), lambda a, p: a.bitwiseXOR(p)
        ),
    )


def _signatures(distance: int, shorter_length: Column) -> list[Column]:
    """Hashes of all parts but ``distance``, for every choice of those left out."""
    return [
        F.xxhash64(F.lit(distance), shorter_length, *[F.lit(i) for i in kept], *[F.col("parts")[i] for i in kept])
        for kept in combinations(range(PARTS), PARTS - distance)
    ]


def letter_vectors(words: DataFrame) -> DataFrame:
    """(word, n, parts) for distinct (word, n): the hashed parts of each letter vector."""
    return words.select("word", "n", _part_hashes(F.col("word")).alias("parts"))


def near_pairs(parted: DataFrame) -> DataFrame:
    """(word, n, other, other_n): words one edit apart, once for each signature they share.

    The sides hold many signatures for each word, so they are far larger than the
    table they come from and are always joined by a shuffle, never broadcast.
    """
    length = F.length("word")
    equal_length = _signatures(2, length)
    shorter = parted.select("word", "n", F.explode(F.array(*equal_length, *_signatures(1, length))).alias("signature"))
    longer = parted.select(
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.explode(F.array(*equal_length, *_signatures(1, length - 1))).alias("signature"),
    )
    one_edit = F.levenshtein("word", "other", 1) == 1
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    return shorter.join(
        longer.hint("merge"), (shorter["signature"] == longer["signature"]) & once & one_edit
    ).select("word", "n", "other", "other_n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each pair of words one edit apart, both ways round.

    ``words`` holds distinct (word, n).
    """
    parted = written(letter_vectors(words), "letter-vectors")
    distinct = written(near_pairs(parted).distinct(), "near-words")
    return distinct.unionByName(distinct.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the end of each chain of forms.

    Every round doubles the steps taken, so few rounds follow long chains.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(reached.join(onward.hint("merge"), "root", "left"), "spelling-roots")
        if moved.filter("next IS NOT NULL").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, lead: int = 5) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every word of ``docs``.

    Words have at least ``min_chars`` letters and ``min_count`` occurrences (``n``).
    ``form`` is the most frequent word one edit away (ties: the first in code-point
    order) if it occurs at least ``lead`` times as often, else null; ``root`` follows
    forms to the last and is the word itself where there is none.  Repeated rows
    count each time; null and empty texts have no words.
    """
    words = written(word_counts(docs, min_chars, min_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= lead * F.col("n")
    formed = written(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            F.when(usual, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
