"""Recognising licences sentence by sentence, with built-in functions only.

After German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010). A text is split into sentences, which are normalised and mapped to the
identifiers of known licence sentences. Ordered rules then match the sequence of identifiers. So a
licence is told from its siblings by the clauses that it has, and a passing mention counts for
nothing. It takes one pass and no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.llm.documents import bind_once, text_or_empty
from curblake.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Other sentences, such as the numbers of clauses, that may stand between two of one rule.
MAX_GAP = 2

# A full stop before white space, except in "v. 2.0"; a blank line; or a line that begins with the
# label "License:". Any other line break may be a wrap.
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[ \t\r]*+\n|\n(?=[^\p{L}\n]*+licen[cs]e:)"
_SEPARATORS = r"[^\p{L}\p{N}.]++|\.(?![0-9])|(?<![0-9])\."
_UNMATCHED_PLACEHOLDER = "-"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add ``licenses``, their most restrictive ``license_category``, and the ``license_sentences``.

    Licences are sorted and listed once. The sentences are the identifiers found, in text order.
    Terms that no rule knows give "Unknown". Each row is scanned by itself, whatever its other
    columns hold; a null or empty text has no licences and the category "none".
    """

    def findings(identifiers: Column, matched: Column) -> Column:
        strictest = F.coalesce(F.array_max(matched.rank), F.lit(0))
        return F.struct(
            F.array_sort(F.array_distinct(matched.license)).alias("licenses"),
            F.lit(list(CATEGORIES))[strictest].alias("license_category"),
            F.array_remove(identifiers, _UNMATCHED_PLACEHOLDER).alias(
                "license_sentences"
            ),
        )

    identifiers = bind_once(
        F.lower(text_or_empty()),
        lambda text: _extract_sentence_ids(text, sentences, cues),
    )
    found = bind_once(
        identifiers,
        lambda ids: bind_once(_match_rules(ids, rules), partial(findings, ids)),
    )
    scanned = docs.select(F.struct("*").alias("row"), F.inline(F.array(found)))
    row = F.col("row")
    for name in scanned.columns[1:]:
        row = row.withField(name, F.col(name))
    return scanned.select(row.alias("row")).select("row.*")


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], cues: Sequence[str]
) -> Column:
    """The identifiers of a lower-case text's sentences, with a placeholder for each other one."""

    def has_cue(part: Column) -> Column:
        return reduce(or_, (part.contains(cue) for cue in cues))

    def identify(sentence: Column) -> Column:
        known = bind_once(
            _normalise_sentence(sentence),
            lambda words: _match_known_sentences(words, sentences),
        )
        return F.coalesce(
            F.when(has_cue(sentence), known), F.lit([_UNMATCHED_PLACEHOLDER])
        )

    found = F.flatten(F.transform(F.split(text, _SENTENCE_END), identify))
    return F.when(has_cue(text), found).otherwise(F.array())


def _normalise_sentence(sentence: Column) -> Column:
    """Words and version numbers, with one space before, between and after them."""
    spaced = F.concat(
        F.lit(" "), F.regexp_replace(sentence, _SEPARATORS, " "), F.lit(" ")
    )
    return F.replace(
        F.regexp_replace(spaced, " +", " "), F.lit("licenc"), F.lit("licens")
    )


def _match_known_sentences(words: Column, sentences: Mapping[str, str]) -> Column:
    """The identifiers of the known wordings in a sentence, in order; null if none, or if denied."""
    names = F.lit(list(sentences))
    places = F.array(
        *(
            F.regexp_instr(words, F.lit(f"(?:^| ){wording} "))
            for wording in sentences.values()
        )
    )

    def in_order(places: Column) -> Column:
        starts = F.array_sort(F.array_distinct(F.array_remove(places, 0)))
        found = F.transform(
            starts, lambda start: names[F.array_position(places, start) - 1]
        )
        return F.when(F.array_max(places) > 0, found)

    return F.when(~words.rlike(f" {NEGATION_PATTERN} "), bind_once(places, in_order))


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """The ``license`` and category ``rank`` of each matching rule, which uses up its sentences."""
    table = F.array(
        *(
            F.struct(
                F.lit(_rule_to_regex(rule)).alias("pattern"),
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("rank"),
                F.lit(rule.fallback).alias("fallback"),
            )
            for rule in rules
        )
    )

    def state(rest: Column, matched: Column) -> Column:
        return F.struct(rest.alias("rest"), matched.alias("matched"))

    def apply(so_far: Column, rule: Column) -> Column:
        applies = ~rule.fallback | (F.size(so_far.matched) == 0)
        rest = F.regexp_replace(
            so_far.rest,
            rule.pattern,
            F.lit(f"<{_UNMATCHED_PLACEHOLDER}>" * (MAX_GAP + 1)),
        )
        matched = state(rest, F.array_append(so_far.matched, rule))
        return F.when(
            applies & F.regexp_like(so_far.rest, rule.pattern), matched
        ).otherwise(so_far)

    none = F.slice(table, 1, 0)
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    matched = F.aggregate(table, state(sequence, none), apply).matched
    return F.when(
        F.exists(identifiers, lambda name: name != _UNMATCHED_PLACEHOLDER), matched
    ).otherwise(none)


def _rule_to_regex(rule: LicenseRule) -> str:
    """A rule as a regular expression over identifiers in angle brackets."""
    gap = f"(?:<{_UNMATCHED_PLACEHOLDER}>){{0,{MAX_GAP}}}"
    steps = rule.sentences.split()
    return "".join(
        f"(?:<(?:{step.rstrip('?')})>{gap}){'?' * step.endswith('?')}" for step in steps
    )
