"""PII detectors: a pattern finds candidate spans, a validator checks them, and context words adjust the score."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

Span = tuple[int, int]

_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    ``score`` is the base confidence for a valid span, which nearby ``context`` words boost. ``trigger`` is a
    regex prefilter: text that does not match it cannot contain a span and is skipped. If ``certain`` is set,
    spans are reported regardless of score.
    """

    kind: str
    trigger: str
    propose: Callable[[str], Iterator[Span]]
    validate: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False


def make_regex_matcher(pattern: str) -> Callable[[str], Iterator[Span]]:
    """Build a matcher that yields the span of each leftmost non-overlapping match, or of its capture group if any."""
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def mail_addresses(text: str) -> Iterator[Span]:
    """Yield email address spans, matching the domain before the local part to avoid quadratic time on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def passes_luhn(number: list[int]) -> bool:
    """Validate the Luhn checksum used by payment cards (ISO/IEC 7812)."""
    return (
        sum(number[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in number[-2::-2])
    ) % 10 == 0


def is_card(span: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    return 13 <= len(number := _extract_digits(span)) <= 19 and passes_luhn(number)


def is_iban(span: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    normalized = span.replace(" ", "")
    as_digits = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(as_digits) % 97 == 1


def is_routing_number(span: str) -> bool:
    """Validate the weighted checksum of a nine-digit US bank (ABA) routing number."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(span), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def is_ipv4(span: str) -> bool:
    """Check that no octet exceeds 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_ipv6(span: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, which excludes ``a::b`` in source code."""
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return len(span.replace(":", " ").split()) >= 3


def is_phone(span: str) -> bool:
    """Check for 9 to 15 digits, where 15 is the E.164 maximum."""
    return 9 <= len(_extract_digits(span)) <= 15


def is_social_security_number(span: str) -> bool:
    """Validate an SSN by rejecting area, group and serial numbers that are never issued."""
    area, group, serial = span.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def looks_random(span: str) -> bool:
    """Check that the span has enough distinct characters to be a real key rather than a placeholder."""
    return len(set(span)) >= 8


def _extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character in digits]


_DIGIT = "[0-9]"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_SECRET_WORDS = "apikey auth bearer credential key passwd password pwd secret token"

DETECTORS = (
    Detector(
        "email",
        "@",
        mail_addresses,
        bool,
        0.85,
        "contact email mail write",
        certain=True,
    ),
    Detector(
        "ip",
        _DIGIT,
        make_regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        is_ipv4,
        0.6,
        "address client host ip server",
        certain=True,
    ),
    Detector(
        "card",
        _DIGIT,
        make_regex_matcher(r"[0-9](?:[ -]?[0-9])+"),
        is_card,
        0.75,
        "amex card carte credit debit karte mastercard tarjeta visa",
        certain=True,
    ),
    Detector(
        "phone",
        r"\+",
        make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone,
        0.7,
        _PHONE_WORDS,
        certain=True,
    ),
    Detector(
        "iban",
        _DIGIT,
        make_regex_matcher(
            r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
        ),
        is_iban,
        0.85,
        "account bank compte cuenta iban konto",
    ),
    Detector(
        "routing_number",
        _DIGIT,
        make_regex_matcher(r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])"),
        is_routing_number,
        0.25,
        "aba bank routing",
    ),
    Detector(
        "ssn",
        _DIGIT,
        make_regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Detector(
        "local_phone",
        _DIGIT,
        make_regex_matcher(
            r"[(0-9](?<![\w(.+-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])"
        ),
        is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Detector(
        "ipv6",
        ":[0-9A-Fa-f:]",
        make_regex_matcher(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"
        ),
        is_ipv6,
        0.6,
        "address client host ip server",
    ),
    # Documented prefixes of AWS access keys and of GitHub and Slack tokens.
    Detector(
        "access_key",
        "AKIA|gh[opsu]_|xox[bp]-",
        make_regex_matcher(
            r"\b(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[bp]-[A-Za-z0-9-]{20,100})\b"
        ),
        looks_random,
        0.85,
        _SECRET_WORDS,
    ),
    Detector(
        "secret",
        "[=:]",
        make_regex_matcher(r"""[=:] ?["']?([\w+/-]{12,})"""),
        looks_random,
        0.25,
        _SECRET_WORDS,
    ),
)
