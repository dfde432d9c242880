"""PII recognizers, each combining a regex, a validator and context words that adjust the score.

Every pattern runs in time linear in the text length. A match that begins with a run of characters
is only attempted at the start of that run; if it fails there, no later start could succeed.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        kind: Entity type assigned to detected spans.
        pattern: Finds leftmost, non-overlapping candidates. Uses the ``regex`` package's syntax.
        hint: RE2 pattern used to prefilter batches. Must match every text that ``pattern`` does.
        confirm: Validates a candidate. Invalid candidates are dropped and not retried.
        score: Base confidence score of a validated span, before context adjustment.
        supporting: Context words that raise the score.
        opposing: Context words that lower the score.
        always: Whether to report validated spans regardless of score or overlap.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirm: Callable[[str], bool] = bool
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    always: bool = False


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    return 14 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_NON_PII_ID_WORDS = ("order", "invoice", "tracking", "serial", "part", "sku", "isbn")
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax")

# Number of characters after the IBAN check digits, by country. Matching an exact length avoids
# capturing the word that follows a space-separated IBAN.
_IBAN_LENGTHS = {
    11: "NO",
    12: "BE",
    14: "DK|FI|NL",
    16: "AT|EE|LT|LU",
    17: "CH|HR|LI|LV",
    18: "BG|DE|GB|IE",
    20: "CZ|ES|RO|SE|SK",
    21: "PT",
    23: "FR|GR|IT",
    24: "HU|PL",
}
_SPACED_IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.8,
        supporting=("email", "mail", "contact", "write"),
        opposing=("placeholder", "dummy"),
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]",
        score=0.6,
        confirm=is_ipv4,
        supporting=("ip", "address", "host", "server", "client"),
        opposing=("version", "release", "section", "build"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]++)++",
        hint=r"[0-9](?:[ -]?[0-9]){13}",
        score=0.7,
        confirm=is_card,
        supporting=("card", "credit", "debit", "visa", "mastercard", "amex", "cvv"),
        opposing=_NON_PII_ID_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.6,
        confirm=lambda text: 10 <= len(extract_digits(text)) <= 15,
        supporting=_PHONE_WORDS,
        opposing=_NON_PII_ID_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{_SPACED_IBAN}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.8,
        confirm=is_iban,
        supporting=("iban", "account", "bank", "transfer"),
        opposing=_NON_PII_ID_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-",
        score=0.55,
        confirm=is_ssn,
        supporting=("ssn", "social", "security", "taxpayer"),
        opposing=_NON_PII_ID_WORDS,
    ),
    Recognizer(
        "sin",
        r"(?<![\w-]|[0-9] )[0-9]{3}([ -])[0-9]{3}\1[0-9]{3}(?![\w-]| [0-9])",
        hint="[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}",
        score=0.3,
        confirm=lambda text: passes_luhn(extract_digits(text)),
        supporting=("sin", "social", "insurance"),
        opposing=_NON_PII_ID_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        hint="[0-9]{3}[ .-][0-9]{4}",
        score=0.35,
        supporting=_PHONE_WORDS,
        opposing=_NON_PII_ID_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirm=is_ipv6,
        supporting=("ip", "address", "host", "server", "client"),
    ),
    Recognizer(
        "credential",
        r"\bAKIA[A-Z0-9]{16}\b"
        r"""|\b(?i:password|passwd|secret|token|api_?key) ?= ?["']?\K[^\s"']{8,}+""",
        hint="AKIA|=",
        score=0.6,
        supporting=("password", "passwd", "secret", "token", "key"),
        opposing=("placeholder", "dummy", "example"),
    ),
)
