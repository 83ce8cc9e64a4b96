"""Synthetic sentences for training the PII detector when no labelled data is available.

All values are randomly generated. PII values and hard negatives (non-PII with a similar format)
appear with and without cue words, and sometimes next to each other.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.pii_features import NEGATIVE_CUE_WORDS, CUE_WORDS
from riskloom.llm.pii_spans import (
    PII_KINDS,
    SPANS_SCHEMA,
    Span,
    iban_remainder,
    is_valid,
    luhn_remainder,
)
from riskloom.sources.tables import create_small_df

# Placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), X a hex digit, W a word.
PII_FORMATS = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] com",
        "W(at)W.de",
        "W at W dot net",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2XXX:XXX:XXXX:XX:XXXX:X:XXX:XXXX",
        "fe80::XXXX:XXX:XXXX",
    ),
    "card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #######", "+## # ## ## ## ##", "+###########"),
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0# ## ## ## ##",
            "0##/#######",
        ),
    ),
    "iban": (
        "DE00##################",
        "ES00 #### #### #### #### ####",
        "BE00 #### #### ####",
    ),
    "national_id": ("1##-N#-N###", "5##-N#-N###"),
}
# Formats that count as PII only after a cue word. Their checksums are not made valid.
CUED_PII_FORMATS = {
    "card": ("################", "#### #### #### ####"),
    "phone": ("##########", "0##########", "### ### ###"),
    "national_id": ("1## N# N###",),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "#########",
        "##########",
        "1############",
        "################",
        "###################",
    ),
    *(
        "20##-0#-1# 1#:##:##",
        "1#.0#.20## 1#.##",
        "19##-19## 20##-20##",
        "978-#-###-#####-#",
    ),
    *("N ### ### ###", "N.###.###.###.###", "##.####### ##.#######", "1.3.#.#.#.O.#"),
    *("## ### # #### ## ###", "#### #### #### #### #### ####", "N# N# N# N# N# N#"),
    *(
        "XXXXXXXX-####-####-####-XXXXXXXXXXXX",
        "XXXXa############fXXXX",
        "XXXXc#########",
    ),
    *("N##.9##.O.9##", "###-#######-#######", "XX:XX:XX"),
)
# Formats that count as non-PII only after a negative cue word.
CUED_HARD_NEGATIVE_FORMATS = ("#.#.#.O", "N##-N##-####", "1##-N#-N###")


def generate_labelled_sentences(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return ``count`` rows of synthetic ``text`` with their ground-truth PII ``spans``."""
    rng = Random(seed)
    rows = (_generate_sentence(rng) for _ in range(count))
    return create_small_df(spark, rows, f"text string, spans {SPANS_SCHEMA}")


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, cue, value = _generate_value(rng)
        text += _fill_template("W " * rng.choice((0, 1, 3, 4, 5, 6)), rng)
        if cue:
            text += cue + _fill_template(rng.choice((" ", ": ", " W ", " W W: ")), rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ", ", ". ", "\n", "!! "))
    return text, spans


def _generate_value(rng: Random) -> tuple[str | None, str | None, str]:
    """Sample a PII kind (None for a hard negative), an optional cue word and a value."""
    kind = rng.choice((*PII_KINDS, "card", "phone")) if rng.random() < 0.5 else None
    cue = (
        rng.choice(CUE_WORDS.get(kind, NEGATIVE_CUE_WORDS))
        if rng.random() < 0.5
        else None
    )
    cued_formats = (
        CUED_PII_FORMATS.get(kind, ()) if kind else CUED_HARD_NEGATIVE_FORMATS
    )
    if cue and cued_formats and rng.random() < 0.3:
        return kind, cue, _fill_template(rng.choice(cued_formats), rng)
    value = _fill_template(
        rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), rng
    )
    if kind is None and is_valid("card", value):
        # Resample: a hard negative that passes the checksum is indistinguishable from a card number.
        return _generate_value(rng)
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        value = value[:-1] + str(-luhn_remainder(digits[:-1] + "0") % 10)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    return kind, cue, value


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "O": lambda: str(rng.randrange(256)),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
