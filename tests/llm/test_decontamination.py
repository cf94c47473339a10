"""Benchmark passages against a plain comparison of all places."""

import re

from biotables.llm import decontamination as D
from tests.llm.texts import ODD_TEXTS, documents, words

ITEMS = [words(900 + i, n) for i, n in enumerate((8, 15, 40, 60))] + [None, "", "too short to tell"]


def planted():
    edited = ITEMS[2].split()
    edited[10], edited[25] = "other", "replaced"
    return [
        *ODD_TEXTS,
        *(f"{words(i, 50)} {ITEMS[i]}. {words(i + 50, 30)}" for i in range(4)),
        f"{words(5, 30)} {' '.join(edited)} {words(6, 30)}",
        ITEMS[1].upper().replace(" ", " , "),
        " ".join(ITEMS[3].split()[:6]) + " " + words(7, 40),
        "too short to tell",
        *(words(s, 200) for s in range(70, 90)),
    ]


def found_by_definition(text, item):
    """True if an aligned stretch with an unbroken seed agrees in enough words, or a short item is there whole."""
    a, b = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item))
    if 0 < len(b) < 8:
        return any(a[i : i + len(b)] == b for i in range(len(a)))
    for i in range(len(a) - 7):
        for j in range(len(b) - 7):
            if any(all(a[i + k] == b[j + k] for k in range(8) if m[k] == "1") for m in D.MASKS):
                lo, hi = min(i, j, D.REACH), min(len(a) - i, len(b) - j, 8 + D.REACH)
                if sum(a[i + k] == b[j + k] for k in range(-lo, hi)) >= D.SIMILARITY * (lo + hi):
                    return True
    return False


def test_overlaps_equal_a_plain_search(spark):
    texts = planted()
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in D.overlaps(documents(spark, texts), benchmark).collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(ITEMS) if found_by_definition(t, item)}
    assert got == want
    assert {(9 + i, i) for i in range(4)} | {(13, 2), (14, 1), (16, 6)} == want


def test_items_without_spaces_or_ids(spark):
    chinese, thai = "海洋里的浮游生物每天晚上游到水面", "แพลงก์ตอนลอยอยู่ในทะเล"
    texts = [f"我们知道{chinese}然后回去", f"เรารู้ว่า{thai}ทุกวัน", f"{words(1, 40)} {ITEMS[1]}", "今天海洋很平静", f"in {words(2, 3)} there"]
    rows = [(1, chinese), (2, thai), (None, ITEMS[1]), (None, words(2, 3)), (None, words(3, 30))]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in D.overlaps(documents(spark, texts), benchmark).collect())
    assert got == [(0, 1), (1, 2), (2, None), (4, None)]


def test_clean_text_that_shares_an_id_stays(spark):
    benchmark = spark.createDataFrame([(1, ITEMS[2])], "item_id long, text string")
    docs = documents(spark, [(1, ITEMS[2], None, None, None), (1, words(1, 50), None, None, None)])
    assert [r.text for r in D.drop_contaminated(docs, benchmark).collect()] == [words(1, 50)]


def test_contaminated_rows_go(spark):
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    rows = [(1, ITEMS[2], None, None, None), (2, words(1, 50), None, None, None), (2, words(1, 50), None, None, None), (None, "x", None, None, None), (None, f"see {ITEMS[2]}", None, None, None)]
    docs = documents(spark, rows).selectExpr("*", "'a' AS words", "1 AS item_id")
    kept = D.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2]
    assert D.drop_contaminated(docs.limit(0), benchmark.limit(0)).count() == 0


def test_main_path_runs_no_python(spark):
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    plan = D.overlaps(documents(spark, ["a b"]), benchmark)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
