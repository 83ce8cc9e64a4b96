"""Find PII spans in a text: validated strict matches and loose candidate matches."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
STRICT_KINDS = PII_KINDS[:4]
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

# Every strict or candidate span contains one of these, so texts without a match can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|\[at\]|\(at\)| dot |[a-f]:[a-f:]"

# Strict patterns. The leading assertions only keep matching linear-time on long character runs.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose patterns: obfuscated emails, IPv4 and IPv6 addresses, IBANs and national IDs.
LOOSE_PATTERNS = {
    "email": (
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?(?:@|\[at\]|\(at\)) ?[\w-]{1,63}"
        r"(?:(?: ?(?:\[dot\]|\(dot\)) ?| dot |\.)[\w-]{1,63}){1,4}"
        r"| at [\w-]{1,63}(?: dot [\w-]{1,63}){1,4})"
    ),
    "ip": (
        r"(?i)(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
        r"|(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?!\w)"
    ),
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "national_id": r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
}
# Total digit counts that make up to six adjacent digit groups a candidate of each kind.
DIGIT_COUNT_RANGES = {"card": range(12, 20), "phone": range(9, 16)}
MAX_DIGIT_GROUPS = 6

_STRICT_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in STRICT_PATTERNS.items()
}
_LOOSE_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in LOOSE_PATTERNS.items()
}
_DIGIT_RUN_REGEX = regex.compile(r"([+(]?[0-9]++)(?:\)?[ ./-]?(\(?[0-9]++))*+")
_NON_DIGIT_REGEX = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        """Return the sort key: start offset, then kind."""
        return self.start, PII_KINDS.index(self.kind)


def strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass its validity check."""
    spans = (
        Span(kind, *match.span())
        for kind, pattern in _STRICT_REGEXES.items()
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    )
    return sorted(spans, key=Span.order)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. They may overlap, and many are false positives."""
    for kind, pattern in _LOOSE_REGEXES.items():
        for match in pattern.finditer(text, overlapped=True):
            yield Span(kind, *match.span())
    for digit_run in _DIGIT_RUN_REGEX.finditer(text):
        groups = [digit_run.span(1), *digit_run.spans(2)]
        for i, (start, _) in enumerate(groups):
            n_digits = 0
            for group_start, end in groups[i : i + MAX_DIGIT_GROUPS]:
                n_digits += end - group_start - (text[group_start] in "+(")
                yield from (
                    Span(kind, start, end)
                    for kind in DIGIT_COUNT_RANGES
                    if n_digits in DIGIT_COUNT_RANGES[kind]
                )


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the checksum or range checks for its PII kind."""
    digits = _NON_DIGIT_REGEX.sub("", value)
    match kind:
        case "email":
            return "@" in value
        case "ip":
            octets = [octet.lstrip("0") for octet in _NON_DIGIT_REGEX.split(value)]
            return len(octets) == 4 and all(
                (len(octet), octet) <= (3, "255") for octet in octets
            )
        case "card":
            return (
                len(digits) in DIGIT_COUNT_RANGES[kind] and luhn_remainder(digits) == 0
            )
        case "phone":
            return len(digits) in DIGIT_COUNT_RANGES[kind]
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case _:
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 checksum modulo 97, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
