import pytest
from pyspark.sql import functions as F

from biotables.functions import identifiers as I
from biotables.functions import names as N
from biotables.functions import values as V

# (input, genus_species, level): the documented examples plus edge cases.
NAME_CASES = [
    ("Sardinella+Sardinops", "Sardinella spp", "species complex"),
    ("Clupeidae n.i.", "Clupegenus sp", "family level identification"),
    ("Engraulis - group", "Engraulis indet", "genus level identification"),
    ("Lutjanus (Paradies) argentimaculatus (Forsskål, 1775)", "Lutjanus argentimaculatus", "accepted"),
    ("Chiridius poppei Giesbrecht, 1893", "Chiridius poppei", "accepted"),
    ("Larvae n.i.", "Larvae n", "accepted"),
    ("Abylopsis tetragona (Otto, 1823)", "Abylopsis tetragona", "accepted"),
    ("Aetideus armatus (Boeck, 1872)", "Aetideus armatus", "accepted"),
    ("Amphipoda", "Amphipoda", None),
    (None, None, None),
    ("", "", None),
    ("eggs+larvae", "NA spp", "species complex"),
    ("Clupeidae n.i. + eggs", "Clupeidae spp", "species complex"),
    ("Sparidae or Gobiidae n.i.", "Spargenus sp", "family level identification"),
    ("Pseudo-nitzschia sp.", "Pseudo indet", "genus level identification"),
    ("Oithona spp.", "Oithona spp", "accepted"),
    (" Acartia clausi", " Acartia clausi", None),
    ("Acartia  clausi", "Acartia  clausi", "accepted"),
    ("Calanus Leach, 1816", "Calanus Leach, 1816", None),
    ("Lea ziaata", "Lea ziaata", "accepted"),
    ("Genus (Sub) alba (X, 1900)", "Genus alba", "accepted"),
    ("Nysiidae n.i.", "Nysigenus sp", "family level identification"),
]


def test_name_rules(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAME_CASES], "t string")
    got = df.select(
        "t", N.standardize_name(F.col("t")).alias("gs"), N.identification_level(F.col("t")).alias("lvl")
    ).collect()
    assert [(r.t, r.gs, r.lvl) for r in got] == NAME_CASES


def test_match_key_pieces(spark):
    df = spark.createDataFrame([("Acartia clausi",), ("Acartia  clausi",), ("Amphipoda",), (None,)], "gs string")
    g, s = N.genus_part(F.col("gs")), N.species_part(F.col("gs"))
    rows = df.select(g.alias("g"), s.alias("s"), N.match_key(g, s, F.col("gs")).alias("k")).collect()
    assert [tuple(r) for r in rows] == [
        ("Acartia", "clausi", "Acartia clausi"),
        ("Acartia", "", "Acartia "),
        ("Amphipoda", None, "Amphipoda"),
        (None, None, None),
    ]


def test_identifier_cleaning(spark):
    ids = ["MC 1", "MC-1", "MC2", "318", None, "%cover", "#1 net", "sampleID", "Ørsted é", "'q'", "__"]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    got = [r[0] for r in df.select(I.clean_identifier(F.col("s"))).collect()]
    assert got == [
        "mc_1", "mc_1", "mc2", "x318", "na", "percent_cover", "number_1_net", "sample_id",
        "orsted_e", "q", "x",
    ]


def test_column_names_agree_with_identifier_cleaning(spark):
    names = ["TAXA", "_uuid", "meta/instanceID", "MC 1", "MC-1"]
    assert I.clean_names(names) == ["taxa", "uuid", "meta_instance_id", "mc_1", "mc_1_2"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    cleaned = [r[0] for r in df.select(I.clean_identifier(F.col("s"))).collect()]
    assert cleaned[:3] == ["taxa", "uuid", "meta_instance_id"]


@pytest.mark.parametrize(
    "x,text",
    [(0.0, "0"), (15.2, "15.2"), (100000.0, "100000"), (3.3333333333333335, "3.33333333333333"),
     (1e-5, "0.00001"), (-2.5, "-2.5"), (1e15, "1e+15"), (None, None)],
)
def test_number_text(spark, x, text):
    got = spark.createDataFrame([(x,)], "x double").select(V.number_text(F.col("x"))).first()[0]
    assert got == text


def test_sample_dates(spark):
    cells = ["30707", "30707.4", "n/a", "2019-01-08", "2019-01-08 00:00:00", "pending", None, "2019-13-45"]
    got = [
        None if r[0] is None else r[0].isoformat()
        for r in spark.createDataFrame([(c,) for c in cells], "c string")
        .select(V.sample_date(F.col("c")))
        .collect()
    ]
    assert got == ["1984-01-26", "1984-01-26", None, "2019-01-08", "2019-01-08", None, None, None]


def test_only_whole_numbers_and_folded_marks(spark):
    row = spark.createDataFrame([("12\n", "-1.5", "é 1")], "a string, b string, c string").select(
        V.parse_plain_number(F.col("a")), V.serial_to_date(F.col("b")).cast("string"), I.clean_identifier(F.col("c"))
    ).first()
    assert tuple(row) == (None, "1899-12-29", "e_1")
