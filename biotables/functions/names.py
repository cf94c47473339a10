"""How a free-text taxon name is read: one interpretation, as Column expressions.

A name is taken apart once, into its leading word and what follows it.  From
these parts comes one structure with the short name and the level that the
text identifies, so both always rest on the same reading.  Texts are never
trimmed, and a word is one ASCII capital followed by ASCII lower-case letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, the no-break space included.
GAP = r"[\s\p{Z}]"


def read_name(text: Column) -> Column:
    """Struct (name, level) of a raw taxon text; null for a null text.

    From the most to the least special form:

    - several taxa joined by ``+``: the leading word and ``spp``;
    - an unidentified member of a family: the family's stem, ``genus sp``;
    - a group named after a genus, marked by a dash: the genus and ``indet``;
    - genus and species, with or without subgenus and author: both names;
    - anything else stays as it is and has no level.
    """
    leading = F.regexp_extract(text, "^[A-Z][a-z]+", 0)
    rest = F.substr(text, F.length(leading) + 1)
    follows = F.regexp_replace(rest, f"^{GAP}+", "")
    # The species keeps the gap before it; a subgenus in brackets is passed over.
    species = F.regexp_extract(rest, f"^(?:{GAP}+[(][A-Z][a-z]+[)])?({GAP}+[a-z]+)", 1)
    stem_of_family = F.regexp_extract(text, "([A-Z][a-z]*)idae", 1)

    def reading(name: Column, level: str | None) -> Column:
        return F.struct(name.alias("name"), F.lit(level).cast("string").alias("level"))

    has_leading = leading != ""
    return (
        F.when(text.contains("+"), reading(F.concat(F.when(has_leading, leading).otherwise("NA"), F.lit(" spp")), "species complex"))
        .when(text.rlike(f"[A-Z][a-z]*idae{GAP}+n[.]i[.]"), reading(F.concat(stem_of_family, F.lit("genus sp")), "family level identification"))
        .when(has_leading & follows.startswith("-"), reading(F.concat(leading, F.lit(" indet")), "genus level identification"))
        .when(has_leading & (species != ""), reading(F.concat(leading, species), "accepted"))
        .when(text.isNotNull(), reading(text, None))
    )


def standardize_name(text: Column) -> Column:
    """Short form, mostly "Genus species", of a raw taxon text."""
    return read_name(text)["name"]


def identification_level(text: Column) -> Column:
    """What a raw taxon text identifies, judged by its form alone."""
    return read_name(text)["level"]


def genus_part(genus_species: Column) -> Column:
    """First piece of the name split at every single space."""
    return F.get(F.split(genus_species, " "), 0)


def species_part(genus_species: Column) -> Column:
    """Second piece of the name split at every single space; null when absent."""
    return F.get(F.split(genus_species, " "), 1)


def match_key(genus: Column, species: Column, fallback: Column) -> Column:
    """Register lookup key: "genus species", else the genus, else the fallback."""
    return F.coalesce(F.concat(genus, F.lit(" "), species), genus, fallback)
