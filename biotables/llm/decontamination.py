"""Find benchmark passages in training documents by spaced-seed hashing.

A spaced seed is a mask over a few consecutive words that ignores some of them.
Every place of a benchmark item and of a document is hashed under each mask;
equal hashes are hits, also where an ignored word was replaced.  Around each
hit the words are then compared one by one, and the place counts as an overlap
if enough of them agree.  Items with fewer words than a mask are hashed whole and
found where all their words follow each other.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import doc_text, packed_rows, small_side, written

# 1 marks a word that counts, 0 one that may differ.
MASKS = ("11101011", "11010111")
REACH = 6  # words compared on either side of a hit
SIMILARITY = 0.8
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = (
    "[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}]"
)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: lower case, without marks around letters and digits.

    In scripts without spaces each character is a word.
    """
    spaced = F.regexp_replace(text, f"({UNSPACED}\\p{{M}}*)", " $1 ")
    text = F.when(text.rlike(UNSPACED), spaced).otherwise(text)
    words = F.split(F.lower(text), "[^\\p{L}\\p{M}\\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def exploded_seeds(table: DataFrame, *keep: str) -> DataFrame:
    """Rows (``keep``, seed, at) for each mask and each place of the array ``words``."""
    span = len(MASKS[0])
    placed = table.withColumn("places", F.greatest(F.size("words") - (span - 1), F.lit(0)))
    starts = "IF(places = 0, CAST(array() AS array<int>), sequence(0, places - 1))"
    seeds = [
        F.expr(
            f"transform({starts}, i -> xxhash64({m}, "
            + ", ".join(f"words[i + {k}]" for k, counts in enumerate(mask) if counts == "1")
            + "))"
        )
        for m, mask in enumerate(MASKS)
    ]
    return placed.select(*keep, "places", F.posexplode(F.concat(*seeds)).alias("pos", "seed")).select(
        *keep, "seed", (F.col("pos") % F.col("places")).alias("at")
    )


def short_matches(source: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places of ``matches`` for items with fewer words than a mask; None without such items."""
    size = F.size("words")
    short = written(
        items.filter((size > 0) & (size < len(MASKS[0]))).select(
            "item", "item_id", size.alias("words_compared"), F.xxhash64(size, "words").alias("run")
        ),
        "short-items",
    )
    sizes = sorted(r[0] for r in short.select("words_compared").distinct().collect())
    if not sizes:
        return None
    runs = [
        F.expr(
            f"IF(size(words) < {n}, CAST(array() AS array<bigint>), "
            f"transform(sequence(1, size(words) - {n - 1}), i -> xxhash64({n}, slice(words, i, {n}))))"
        )
        for n in sizes
    ]
    return (
        source.select("doc_id", "text_hash", F.explode(F.array_distinct(F.concat(*runs))).alias("run"))
        .join(small_side(short), "run")
        .select(
            "doc_id", "text_hash", "item", "item_id", "words_compared",
            F.col("words_compared").alias("words_equal"), F.lit(1.0).alias("similarity"),
        )
    )


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark passage.

    Documents are named by (doc_id, text_hash), benchmark rows by ``item``, so
    different texts with one id, and benchmark rows without an id, stay apart.
    """
    text = doc_text(docs)
    source = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), word_hashes(text).alias("words")
    )
    items = benchmark.select("item_id", word_hashes(doc_text(benchmark)).alias("words"))
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    seeds = written(
        exploded_seeds(items, "item").select("seed", "item", F.col("at").alias("item_at")),
        "benchmark-seeds",
    )
    hits = written(
        exploded_seeds(source, "doc_id", "text_hash").join(seeds, "seed").drop("seed").distinct(), "seed-hits"
    )
    span = len(MASKS[0])
    compared = (
        source.join(small_side(hits), ["doc_id", "text_hash"])
        .join(items.withColumnRenamed("words", "item_words"), "item")
        # The stretch around a hit, cut where the item or the document ends.
        .withColumn("before", F.expr(f"least(at, item_at, {REACH})"))
        .withColumn("after", F.expr(f"least(size(words) - at, size(item_words) - item_at, {span + REACH})"))
        .select(
            "doc_id",
            "text_hash",
            "item",
            "item_id",
            (F.col("before") + F.col("after")).alias("words_compared"),
            F.expr(
                "size(filter(sequence(-before, after - 1), i -> words[at + i] = item_words[item_at + i]))"
            ).alias("words_equal"),
        )
        .withColumn("similarity", F.col("words_equal") / F.col("words_compared"))
        .filter(F.col("similarity") >= SIMILARITY)
    )
    short = short_matches(source.filter("doc_id IS NOT NULL"), items)
    return compared if short is None else compared.unionByName(short)


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in documents, one row per document and item.

    Returns (doc_id, item_id, words_compared, words_equal, similarity) of the
    best place.  Items under eight words match where a document holds them
    whole, so a single common word matches every document that has it.  Null and
    empty texts match nothing.  Repeated rows count once; benchmark rows without
    an id have a row for each text.
    """
    best = F.max(F.struct("words_equal", "similarity", "words_compared")).alias("best")
    unnamed = F.when(F.col("item_id").isNull(), F.col("item")).alias("unnamed")
    return (
        matches(docs, benchmark)
        .groupBy("doc_id", "item_id", unnamed)
        .agg(best)
        .select("doc_id", "item_id", "best.words_compared", "best.words_equal", "best.similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` without those that hold a benchmark passage.

    Rows without an id are judged by their text like all others.
    """
    # Texts are told apart by their hash, so rows without an id can share one.
    named = F.coalesce("doc_id", F.lit(0)).alias("doc_id")
    rows = packed_rows(docs).select("row", named, "text")
    found = written(matches(rows, benchmark).select("doc_id", "text_hash").distinct(), "contaminated")
    hashed = rows.select("row", "doc_id", F.xxhash64("text").alias("text_hash"))
    return hashed.join(small_side(found), ["doc_id", "text_hash"], "left_anti").select("row.*")
