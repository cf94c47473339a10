import itertools
import random

from pyspark.sql import functions as F

from biotables.operators import taxonomy as T
from biotables.operators.fuzzy import within_distance
from biotables.operators.graph import connected_components
from tests.builders import REGISTER


def reg_row(tid, name, status, acc, family="Aetideidae"):
    genus, _, epithet = name.partition(" ")
    return (tid, name, "Giesbrecht, 1893", f"urn:lsid:example:{tid}", "Species", status, acc,
            None, "Animalia", "Arthropoda", "Copepoda", "Calanoida", family, genus, epithet or None)


def register(spark):
    rows = [
        reg_row(104689, "Chiridius poppei", "accepted", 104689),
        reg_row(1, "Chiridius fictus", "unaccepted", 104689),
        reg_row(2, "Calanus helgolandicus", "accepted", 2, "Calanidae"),
        reg_row(3, "Calanus helgolandicus", "nomen dubium", None, "Calanidae"),
    ]
    return spark.createDataFrame(rows, REGISTER)


def keys(spark, names):
    return spark.createDataFrame([(n,) for n in names], "match_key string")


def test_candidates_and_resolution(spark):
    reg = register(spark)
    k = keys(spark, ["Chiridius poppei", "Chiridius popei", "Chiridius fictus", "Khiridius poppei",
                     "Clupegenus sp", "calanus helgolandicus", None])
    m = T.match_taxa(k, reg)
    got = sorted((r.match_key, r.candidate_rank, r.taxon_id, r.distance) for r in m.collect())
    assert got == sorted([
        ("Chiridius poppei", 1, 104689, 0),
        ("Chiridius popei", 1, 104689, 1),
        ("Chiridius fictus", 1, 1, 0),
        ("Khiridius poppei", None, None, None),
        ("Clupegenus sp", None, None, None),
        ("calanus helgolandicus", 1, 2, 0),
        ("calanus helgolandicus", 2, 3, 0),
    ])
    res = {r.match_key: r for r in T.resolve_accepted_names(m, reg).collect()}
    assert res["Chiridius fictus"].acceptedTaxonID == 104689
    assert res["Chiridius fictus"].acceptedNameUsage == "Chiridius poppei"
    assert res["Chiridius popei"].family == "Aetideidae"
    assert res["Khiridius poppei"].acceptedTaxonID is None


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_variant_join_equals_brute_force(spark):
    rnd = random.Random(7)
    base = ["acartia", "calanus", "oithona", "temora", "paracalanus", "ab", "a", ""]
    words = set(base)
    for w in base:
        for _ in range(4):
            s = list(w)
            op = rnd.choice("ids")
            pos = rnd.randrange(len(s) + 1)
            if op == "i":
                s.insert(pos, rnd.choice("acnoé"))
            elif s:
                p = min(pos, len(s) - 1)
                if op == "d":
                    del s[p]
                else:
                    s[p] = rnd.choice("xyzé")
            words.add("".join(s))
    words = sorted(words)
    left = spark.createDataFrame([(w,) for w in words], "a string")
    right = spark.createDataFrame([(w,) for w in words], "b string")
    for k in (1, 2):
        got = {(r.a, r.b, r.distance) for r in within_distance(left, "a", right, "b", k).collect()}
        want = {(a, b, levenshtein(a, b)) for a, b in itertools.product(words, words) if levenshtein(a, b) <= k}
        assert got == want


def test_connected_components_follow_long_chains(spark):
    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame(
        [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 30)] + [("n035", "n039")], "src string, dst string"
    )
    comp = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(comp[f"n{i:03d}"] == "n000" for i in range(31))
    assert comp["n039"] == "n035" and comp["n036"] == "n036"


def test_name_variant_clusters(spark):
    k = keys(spark, ["Acartia clausi", "Acartia clausii", "Acartia klausii", "Temora stylifera", "acartia clausi"])
    got = {r.match_key: (r.cluster_id, r.cluster_size) for r in T.name_variant_clusters(k).collect()}
    assert got["Acartia klausii"] == ("Acartia clausi", 4)
    assert got["acartia clausi"] == ("Acartia clausi", 4)
    assert got["Temora stylifera"] == ("Temora stylifera", 1)


def test_synonym_chains(spark):
    rows = [
        reg_row(1, "A a", "accepted", 1),
        reg_row(2, "B b", "unaccepted", 1),
        reg_row(3, "C c", "unaccepted", 2),
        reg_row(4, "D d", "unaccepted", 5),
        reg_row(5, "E e", "unaccepted", 4),
        reg_row(6, "F f", "unaccepted", 4),
        reg_row(7, "G g", "nomen dubium", None),
        reg_row(8, "H h", "unaccepted", 99),
        reg_row(9, "I i", "unaccepted", 7),
    ]
    out = {r.taxon_id: (r.final_taxon_id, r.hops, r.outcome)
           for r in T.resolve_synonym_chains(spark.createDataFrame(rows, REGISTER)).collect()}
    assert out == {
        1: (1, 0, "accepted"), 2: (1, 1, "resolved"), 3: (1, 2, "resolved"),
        4: (None, 2, "cycle"), 5: (None, 2, "cycle"), 6: (None, 3, "cycle"),
        7: (None, 0, "unresolved"), 8: (None, 0, "unresolved"), 9: (None, 1, "unresolved"),
    }


def test_register_duplicates(spark):
    dup = T.register_duplicate_names(register(spark)).collect()
    assert [(r.scientific_name, r.n_ids, r.taxon_ids, r.n_accepted, r.statuses) for r in dup] == [
        ("Calanus helgolandicus", 2, [2, 3], 1, ["accepted", "nomen dubium"])
    ]


def test_subgenus_keys(spark):
    from tests.builders import CELLS, LANDED, WORKBOOKS, date_matrix_cells

    cells = date_matrix_cells("W.xlsx", ["30707"], [("Oithona similis Claus", "adult", "1"),
                                                     ("Calanus (Sub) minor", None, "2"), (None, None, "3")])
    cells = [c if not (c[2] == 5 and c[1] == 1) else (*c[:4], "Oithona (Dioithona)") for c in cells]
    wb = spark.createDataFrame([("W.xlsx", "counts_by_date", "ST01", None, LANDED)], WORKBOOKS)
    got = {(r.genus_subgenus, r.taxa): (r.species, r.match_key)
           for r in T.match_key_subgenus(spark.createDataFrame(cells, CELLS), wb).collect()}
    assert got == {
        ("Oithona (Dioithona)", "Oithona similis Claus"): ("similis", "Oithona (Dioithona) similis"),
        (None, "Calanus (Sub) minor"): ("minor", "Calanus minor"),
        (None, None): (None, None),
    }


def test_spelling_variants_of_names_are_never_broadcast(spark):
    left = spark.createDataFrame([("abcd",)], "a string")
    right = spark.createDataFrame([("abxd",), ("xyz",)], "b string")
    pairs = within_distance(left, "a", right, "b", 1)
    assert [tuple(r) for r in pairs.collect()] == [("abcd", "abxd", 1)]
    assert "BroadcastHashJoin [__variant" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_only_names_are_unfolded_into_variants(spark):
    found = T.match_taxa(keys(spark, ["Calanus helgolandicos"]), register(spark))
    # Both register rows of the one name nearby are candidates.
    assert sorted((r.candidate_rank, r.taxon_id, r.distance) for r in found.collect()) == [(1, 2, 1), (2, 3, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    unfolded = [line for line in plan.splitlines() if "Generate explode" in line]
    assert unfolded and not [line for line in unfolded if "taxonomic_status" in line or "taxon_id" in line]
