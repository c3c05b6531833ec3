"""Gazetteers used as features by the PII model. A match alone does not mark a word as PII."""

# Common English, German, French and Spanish given names, excluding those that are also common words.
GIVEN_NAMES = """
    Alejandro Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara
    Benjamin Brian Camille Carlos Carmen Catherine Charles Charlotte Christine Christopher Claire
    Claudia Cristina Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Felix Fernando
    Francisco François George Hannah Hans Helen Henry Isabel Isabelle Jacques James Jane Jason
    Javier Jean Jennifer Jessica John Jonathan Jorge José Joseph Juan Julia Jürgen Karen Karl
    Katharina Kevin Klaus Laura Lena Linda Lisa Louis Lucía Luis Lukas Manuel Margaret Maria María
    Marie Martin Mary Matthew Michael Michel Michelle Miguel Monika Nancy Nathalie Nicolas Nicole
    Oliver Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca
    Richard Robert Sabine Samuel Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Sylvie Thomas
    Ursula William Wolfgang
""".split()

# Street types, grouped by position: after the street name, before it, or attached as a suffix.
TRAILING_STREET_TYPES = (
    "Avenue Boulevard Court Drive Lane Place Road Square Street Terrace Way".split()
)
LEADING_STREET_TYPES = (
    "allée avenida avenue boulevard calle camino chemin paseo plaza rue".split()
)
STREET_SUFFIXES = ("allee", "gasse", "platz", "strasse", "straße", "weg")

_WORD_CLASSES = {
    **dict.fromkeys(map(str.lower, GIVEN_NAMES), "given_name"),
    **dict.fromkeys(
        map(str.lower, TRAILING_STREET_TYPES + LEADING_STREET_TYPES), "street"
    ),
}


def word_class(word: str) -> str | None:
    """Classify a word as ``given_name``, ``street``, ``named_street`` or None, ignoring case."""
    lower = word.lower()
    return _WORD_CLASSES.get(lower) or (
        "named_street" if lower.endswith(STREET_SUFFIXES) else None
    )
