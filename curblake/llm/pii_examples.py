"""Generate training data for an unlabelled corpus by inserting synthetic values into its prose.

The corpus provides in-domain background text. PII values with their usual context cues are the
positive examples, and look-alikes such as order numbers are hard negatives. All values are randomly
generated and are not taken from real people.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from curblake.llm.pii_features import TITLES, iban_remainder
from curblake.llm.pii_patterns import find_base_spans, extract_digits, passes_luhn
from curblake.llm.pii_words import (
    GIVEN_NAMES,
    STREET_SUFFIXES,
    TRAILING_STREET_TYPES,
    LEADING_STREET_TYPES,
)
from curblake.llm.semi_crf import Span

# Template placeholders: # is a digit, % a hex digit, ^ an uppercase letter, * a letter or digit and
# ! a punctuation mark. {N} is a name, {G} a given name, {n} a word, {d} a day, {m} a month, {M} a
# month name, {y} a year and {b} a byte. {S} is a trailing street type, {s} a leading street type
# and {e} a street suffix. {U} and {V} are an uppercase name and an uppercase given name.
_DATE_TEMPLATES = (
    "{y}-{m}-{d}",
    "{d}.{m}.{y}",
    "{m}/{d}/{y}",
    "{d} {M} {y}",
    "{M} {d}, {y}",
)
_CARD_TEMPLATES = (
    "4" + "#" * 15,
    "5" + "#" * 15,
    "4### #### #### ####",
    "5###-####-####-####",
    "3" + "#" * 14,
)
_NAME_PREFIXES = (
    "my name is |Name: |Dear |signed by |regards, |ich heiße |je m'appelle |me llamo "
)

# Each entry is (PII kind, pipe-separated context cues, value templates).
_PII_TEMPLATES = (
    (
        "email",
        "|email: |write to |contact ",
        ("{n}.##@{n}#.{n}.com", "{n}@{n}.org", "{N}.{N}@{n}.de"),
    ),
    (
        "email",
        "|email: |write to ",
        ("{n} [at] {n} [dot] com", "{n}.{n}(at){n}.org", "{n}[at]{n}.net"),
    ),
    (
        "ip",
        "|host |from ",
        (
            "{b}.{b}.{b}.{b}",
            "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%",
            "fe80::%%%:%%%%:%%%%",
        ),
    ),
    ("card", "||card |card number: ", _CARD_TEMPLATES),
    (
        "phone",
        "||call |phone: ",
        ("+1 (###) ###-####", "+## ## #### ####", "+## # ## ## ## ##", "+###########"),
    ),
    (
        "phone",
        "|call |phone: |tel. ",
        ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
    ),
    (
        "phone",
        "call |phone: |tel. |Telefon |teléfono |mobile ",
        ("0## #######", "0#### ######", "### ### ###"),
    ),
    (
        "iban",
        "|IBAN |account ",
        ("DE" + "#" * 20, "DE## #### #### #### #### ##", "GB## ^^^^ #### #### #### ##"),
    ),
    ("national_id", "|SSN |social security number: ", ("###-##-####",)),
    (
        "national_id",
        "passport |passport number: |DNI |tax id ",
        ("^########", "########^", "^^#######"),
    ),
    (
        "birth_date",
        "born |born on |date of birth: |DOB |geboren am |né le |nacido el ",
        _DATE_TEMPLATES,
    ),
    (
        "secret",
        'token = "|token: |api_key=|secret = \'|password: |Bearer |key = "',
        ("%" * 40, "%" * 32, "*" * 24, "*" * 16 + "#", "{n}_" + "*" * 30),
    ),
    (
        "secret",
        'password: |password: |password = "|password=|my password is |passphrase: |Passwort: ',
        ("{n}", "{n}{n}", "{n}{n}{n}", "{N}{N}", "{n}-{n}-{n}", "{n}##"),
    ),
    (
        "name",
        "|".join(f"{title}. " for title in TITLES) + "|Herr |Frau ",
        ("{N}", "{N}", "{N} {N}", "{N} {N}", "{U} {U}"),
    ),
    ("name", _NAME_PREFIXES, ("{N}", "{G}")),
    ("name", _NAME_PREFIXES, ("{U} {U}", "{V} {U}", "{N} {U}", "{V}", "{U}", "^^^")),
    ("name", _NAME_PREFIXES, ("{N} {N}", "{N} {N}", "{N} ^. {N}", "{N} {N}-{N}")),
    ("name", "From: |To: |Author: |written by ", ("{N} {N}", "{N} {N}", "{G} {N}")),
    (
        "name",
        "||||contact |and |Dr. |Dear ",
        ("{G} {N}", "{G} {N}", "{G} ^. {N}", "{G} {N}-{N}"),
    ),
    (
        "address",
        "||lives at |address: ",
        ("# {N} {S}", "## {N} {S}", "### {N} {S}", "#### {N} {S}", "#### {N} {N} {S}"),
    ),
    (
        "address",
        "||lives at |address: ",
        ("{N}{e} #", "{N}{e} ##", "## {s} {N}", "Calle {N} ##"),
    ),
)
_NON_PII_TEMPLATES = (
    (
        None,
        "||order |invoice |ref. ",
        ("#" * 16, "#" * 13, "#" * 10, "#" * 7, "^^-#####", *_CARD_TEMPLATES),
    ),
    (None, "|on |published |updated on |am |le |el ", _DATE_TEMPLATES),
    (
        None,
        "|about |page |in |$|version ",
        ("#", "##", "###", "{y}", "#,###", "##.##", "#.#.##", "##:##", "{y}-{y}"),
    ),
    (
        None,
        "|commit |checksum |id ",
        ("%" * 40, "%" * 32, "%" * 8, "978-#-###-#####-#", "{n}#", "## ## ##"),
    ),
    (
        None,
        "||version |about ",
        (
            "#.#",
            "#.##",
            "##.#",
            "###.#",
            "#.#.#",
            "v#.#",
            "{N} #.#",
            "^^^ #.#",
            "^^-^^ #.#",
        ),
    ),
    (
        None,
        "|||the |in |. |, ",
        ("{N} {N}", "{N} {N} {N}", "{N} ##", "## {N} {N}", "{N} {G}"),
    ),
    (
        None,
        '|the |it is |made by |Note: |status: |type = "|. |, ',
        ("{N}", "{U}", "{U} {U}", "{n}{n}"),
    ),
    (
        None,
        "the password is |the name is |password |name |key ",
        ("wrong", "not", "used", "in"),
    ),
)

_MONTHS = "January February March April May June July August September October November December"
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "!": string.punctuation,
    "*": string.ascii_letters + string.digits,
}
_MARKUP_TEMPLATES = """
    ! !! !!! !{n}! {n}! !#! ##### = {n}={n} {n}: "{n}" <{n}> {n}({n}) {n}_{n} {n}.{n} {n}-{n}
    {n}/{n} {n}!{n}!{n} {n}_{n}.{n}_{n} {N}{N} {N}.{n} {n}.{N}{N} {U}_{U} https://{n}.org/{n}/{n}
""".split()
_CONTEXT_WORDS = 6


def generate_synthetic_examples(
    prose: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` lines with their labelled spans. ``prose`` must contain PII-free passages."""
    rng = Random(seed)
    passages = [passage.split() for passage in prose]
    for _ in range(count):
        words = (
            rng.choice(passages) if passages else [_random_word(rng) for _ in range(12)]
        )
        pos = rng.randrange(len(words) + 1)
        left = " ".join(
            [*words[max(0, pos - rng.randint(0, _CONTEXT_WORDS)) : pos], ""]
        )
        right = words[pos : pos + rng.randint(0, _CONTEXT_WORDS)]
        if rng.random() < 0.2:
            yield _make_hard_negative(left, right, rng), []
            continue
        kind, cues, templates = rng.choice(
            _PII_TEMPLATES if rng.random() < 0.65 else _NON_PII_TEMPLATES
        )
        cue = rng.choice(cues.split("|"))
        value = _with_check_digits(_fill_template(rng.choice(templates), rng), kind)
        while not kind and find_base_spans(value):
            value = _fill_template(rng.choice(templates), rng)
        suffix = cue[-1] if cue.endswith(("'", '"')) else rng.choice(["", "", ",", "."])
        start = len(left + cue)
        spans = [Span(kind, start, start + len(value))] if kind else []
        yield " ".join([left + cue + value + suffix, *right]), spans


def _make_hard_negative(left: str, words: list[str], rng: Random) -> str:
    """Generate unusual non-PII text: title case, uppercase, a repeated word, or markup and code."""
    style = rng.choice(["title", "title", "shouting", "stutter", "markup", "markup"])
    if style == "title":
        title_len = rng.choice([2, 2, 3, 3, _CONTEXT_WORDS])
        return left + " ".join(
            [*map(str.capitalize, words[:title_len]), *words[title_len:]]
        )
    if style == "shouting":
        return (left + " ".join(words)).upper()
    if style == "stutter":
        return " ".join([_random_word(rng).capitalize()] * rng.randint(3, 12))
    parts = (
        _fill_template(rng.choice(_MARKUP_TEMPLATES), rng)
        for _ in range(rng.randint(1, 5))
    )
    return left + " ".join([*parts, *words[:2]])


def _random_word(rng: Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou") for _ in syllables
    )


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "{N}": lambda: _random_word(rng).capitalize(),
        "{U}": lambda: _random_word(rng).upper(),
        "{V}": lambda: rng.choice(GIVEN_NAMES).upper(),
        "{n}": lambda: _random_word(rng),
        "{G}": lambda: rng.choice(GIVEN_NAMES),
        "{S}": lambda: rng.choice(TRAILING_STREET_TYPES),
        "{s}": lambda: rng.choice(LEADING_STREET_TYPES),
        "{e}": lambda: rng.choice(STREET_SUFFIXES),
        "{d}": lambda: f"{rng.randint(1, 28):0{rng.choice([1, 2, 2])}d}",
        "{m}": lambda: f"{rng.randint(1, 12):02d}",
        "{M}": lambda: rng.choice(_MONTHS.split()),
        "{y}": lambda: str(rng.randint(1930, 2025)),
        "{b}": lambda: str(rng.randrange(256)),
    }

    def fill_placeholder(match: re.Match) -> str:
        return (
            generators[match[0]]()
            if match[0] in generators
            else rng.choice(_ALPHABETS[match[0]])
        )

    return re.sub(r"\{.\}|[#%^*!]", fill_placeholder, template)


def _with_check_digits(value: str, kind: str | None) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02d}{value[4:]}"
    return value
