"""Extract format and context features from candidate spans for the PII classifier."""

import re

from riskloom.llm.pii_spans import PII_KINDS, Span, is_valid

CONTEXT_CHARS = 40
CONTEXT_WORDS = 4

# Cue words for each PII kind, in English, French, German and Spanish.
CUE_WORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "kontakt", "correo"),
    "ip": ("ip", "host", "client", "server", "login", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "kreditkarte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "compte", "konto", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer"),
}
# Cue words indicating that a number is not PII.
NEGATIVE_CUE_WORDS = (
    *(
        "version",
        "release",
        "section",
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
    ),
    *("total", "timestamp", "commande", "rechnung", "pedido"),
)

_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[0-9]+")
_NUMBER_BEFORE = re.compile(r"[0-9](\W{0,2})\Z")
_NUMBER_AFTER = re.compile(r"(\W{0,2})[0-9]")


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    return [
        PII_KINDS.index(span.kind),
        *_extract_format_features(span.kind, value),
        *_extract_context_features(span.kind, before, after),
    ]


def _extract_format_features(kind: str, value: str) -> list[float]:
    digit_groups = _NUMBER.findall(value) or [""]
    lengths = [len(group) for group in digit_groups]
    return [
        is_valid(kind, value),
        len(value),
        sum(map(str.isalpha, value)),
        *(
            len(lengths),
            sum(lengths),
            min(lengths),
            max(lengths),
            lengths[0],
            lengths[-1],
        ),
        int(digit_groups[0][:1] or -1),
        *(value.count(char) for char in " -.:/+()["),
        value.count("(") != value.count(")"),
        len(set(value) & set(" -./")),
    ]


def _extract_context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _WORD.findall(before.lower())[::-1][:CONTEXT_WORDS]

    def distance_to_cue(cues: tuple[str, ...]) -> int:
        return next(
            (idx for idx, word in enumerate(preceding_words) if word in cues),
            CONTEXT_WORDS,
        )

    def encode_number_adjacency(match: re.Match | None) -> int:
        return 0 if match is None else 1 if " " in match[1] else 2

    return [
        distance_to_cue(CUE_WORDS[kind]),
        distance_to_cue(NEGATIVE_CUE_WORDS),
        before[-1:].isalnum() + after[:1].isalnum(),
        encode_number_adjacency(_NUMBER_BEFORE.search(before[-3:])),
        encode_number_adjacency(_NUMBER_AFTER.match(after)),
    ]
