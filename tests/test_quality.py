import datetime as dt
from biotables.operators import vocabulary as V
from tests.builders import  VOCABULARY, station

EVENTS = ("workbook string, eventID string, eventDate date, decimalLatitude double, "
          "decimalLongitude double")


def vocabulary(spark, extra=()):
    rows = [
        ("stage", "adult", "Adult", "uri:adult"),
        ("stage", "adult", "Adult", "uri:adult2"),
        ("stage", "juvenile", "Juvenile", None),
        ("unit", "individuals per cubic meter", "Number per cubic metre", "uri:upm3"),
        ("net", "WP2", "WP-2 net", "uri:wp2"),
        ("fixative", "formalin 4%", "Formaldehyde 4%", "uri:f4"),
        *extra,
    ]
    return spark.createDataFrame(rows, VOCABULARY)


def test_map_vocabulary(spark):
    emof = spark.createDataFrame(
        [("W", "o1", "lifeStage", "adult", "categorical"), ("W", "o1", "individualCount", "5",
                                                            "individuals per cubic meter"),
         ("W", "o2", "lifeStage", "Adult ", "categorical"), ("W", "o2", "net", "WP2", "text")],
        "workbook string, occurrenceID string, measurementType string, measurementValue string, "
        "measurementUnit string",
    )
    got = {(r.occurrenceID, r.measurementType): (r.value_term, r.value_uri, r.unit_term)
           for r in V.map_vocabulary(emof, vocabulary(spark)).collect()}
    assert got == {
        ("o1", "lifeStage"): ("Adult", "uri:adult", None),
        ("o1", "individualCount"): (None, None, "Number per cubic metre"),
        ("o2", "lifeStage"): (None, None, None),
        ("o2", "net"): ("WP-2 net", "uri:wp2", None),
    }
    conflicts = V.vocabulary_conflicts(vocabulary(spark)).collect()
    assert [(r.local_term, r.n_mappings) for r in conflicts] == [("adult", 2)]


def test_suggestions_recover_held_out_terms(spark):
    full = vocabulary(spark, extra=[("stage", "nauplius", "Nauplius", "uri:n"),
                                    ("fixative", "ethanol", "Ethanol", "uri:e")])
    # Variant spellings in use that the vocabulary lacks.
    used = spark.createDataFrame(
        [("stage", "Adults", 4), ("stage", "juvenile ", 2), ("stage", "nauplii", 3),
         ("fixative", "Formalin 4 %", 1), ("net", "Bongo", 1)],
        "term_kind string, local_term string, n_uses long",
    )
    got = {r.local_term: r.suggested_term for r in V.suggest_terms(used, full).collect()}
    assert got == {"Adults": "Adult", "juvenile ": "Juvenile", "nauplii": "Nauplius",
                   "Formalin 4 %": "Formaldehyde 4%", "Bongo": None}
