import random
import re
from collections import Counter

from biotables.llm.spelling import letter_vectors, near_pairs, spelling_variants
from tests.llm.texts import ODD_TEXTS, documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, min_chars, min_count, lead):
    found = Counter(
        w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= min_chars
    )
    n = {w: c for w, c in found.items() if c >= min_count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= lead * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)


def check(spark, texts, **limits):
    got = sorted(tuple(r) for r in spelling_variants(documents(spark, texts), **limits).collect())
    assert got == brute_force(texts, limits.get("min_chars", 6), limits.get("min_count", 5), limits.get("lead", 5))
    return {row[0]: row for row in got}


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [
        " ".join("".join(rng.choice("abÉé") for _ in range(rng.randint(2, 6))) for _ in range(rng.randint(0, 60)))
        for _ in range(60)
    ]
    assert len(check(spark, texts + ODD_TEXTS, min_chars=3, min_count=2, lead=2)) > 100


def test_forms_are_followed_to_the_last(spark):
    # Made up for the test: each spelling is one edit from the next and five times as frequent.
    chain = ["abcdef", "abcdefg", "abcdxfg", "abcdxg", "abcdxgh"]
    texts = [f"{word.upper()}, " * 5 ** (i + 1) for i, word in enumerate(chain)]
    rows = check(spark, texts)
    assert rows["abcdef"][2] == "abcdxgh" and rows["abcdxgh"][1:3] == (None, "abcdxgh")


def test_no_rows_and_no_words(spark):
    assert check(spark, []) == {} and check(spark, [None, "", "12 34"]) == {}


def test_signatures_are_never_broadcast(spark):
    # A small table of words becomes a large one of signatures.
    words = spark.createDataFrame([("abcdef", 9), ("abcdeg", 7)], "word string, n long")
    pairs = near_pairs(letter_vectors(words))
    assert {tuple(r) for r in pairs.collect()} == {("abcdef", 9, "abcdeg", 7)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
