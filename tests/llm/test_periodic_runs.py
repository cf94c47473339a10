import random

from biotables.llm.periodic_runs import collapse, collapse_runs
from tests.llm.texts import ODD_TEXTS, documents, words


def brute_force(w: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, kept if no smaller period fits it."""
    runs = set()
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            length = end + q - start
            stretch = w[start : start + length]
            smallest = next(p for p in range(1, q + 1) if stretch[p:] == stretch[:-p])
            if length >= max(6, 4 * q) and smallest == q:
                runs.add((start, length, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def kept(w: list[str], runs) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def test_runs_match_brute_force():
    rng = random.Random(5)
    for trial in range(1500):
        w = []
        while len(w) < rng.randint(1, 120):
            piece = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 30))]
            w += piece * rng.choice([1, 1, 2, 4, 5, 7])
        runs = brute_force(w)
        assert collapse(" ".join(w)) == (runs, kept(w, runs)), w


def test_long_periods_and_a_text_of_one_word():
    page = words(4, 700).split()
    w = words(9, 50).split() + page * 4 + page[:10]
    assert collapse("\n".join(w)) == ([(50, 2810, 700)], " ".join(w[:750]))
    assert collapse("no " * 200000) == ([(0, 200000, 1)], "no")


def test_rows_of_every_kind(spark):
    docs = documents(spark, [*ODD_TEXTS, "so so so so so so", (None, "ab " * 9, None, None, None), (3, "one", "en", "s", 3)])
    got = collapse_runs(docs.withColumnRenamed("source", "runs")).collect()
    assert len(got) == len(ODD_TEXTS) + 3
    by_text = {r["row"].text: r for r in got}
    assert by_text[None].runs == [] and by_text[None].collapsed == ""
    assert by_text["so so so so so so"].collapsed == "so"
    assert [tuple(r) for r in by_text["ab " * 9].runs] == [(0, 9, 1)]
    assert all(r.collapsed == " ".join(t.split(" ")) for t, r in by_text.items() if t in ODD_TEXTS[3:8])
    assert collapse_runs(documents(spark, [])).count() == 0
