"""Fingerprinting and redaction of search query text.

All patterns run in linear time, so inputs of any length are scanned without truncation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, substring, upper, when

from searchlens.functions.labels import first_matching_label

# Patterns for PII and credentials, and for keywords that indicate a false positive.
SSN_PATTERN = r"\d{3}-\d{2}-\d{4}"
CARD_PATTERN = r"\d{4}(?:[- ]?\d{4}){3}"
EMAIL_LOCAL_CHAR_PATTERN = r"[A-Za-z0-9._%+-]"
EMAIL_DOMAIN_PATTERN = r"@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
CREDENTIAL_PATTERN = r"(?i)password|passwd|pwd|secret|token"
CREDENTIAL_OR_API_KEY_PATTERN = CREDENTIAL_PATTERN + r"|api.key"
CARD_FALSE_POSITIVE_PATTERN = r"(?i)version|timestamp|datetime|order.?number|id|code"
PLACEHOLDER_DOMAIN_PATTERN = r"(?i)(?:example|test|sample|placeholder)\.com"

# Replacement strings for a single match or for the entire text.
SSN_MASK = "***SSN***"
CARD_MASK = "***CC***"
EMAIL_MASK = "***EMAIL***"
SSN_DETECTED = "***SSN_DETECTED***"
CARD_DETECTED = "***CC_DETECTED***"
CREDENTIAL_DETECTED = "***CREDENTIAL_DETECTED***"
REDACTED = "***REDACTED***"
MASKED = "***MASKED***"

# Anchor each match to the start of a run of local-part characters or the end of the previous match.
# This stops the regex engine from retrying at every character of a long word.
_EMAIL_PATTERN = rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR_PATTERN})){EMAIL_LOCAL_CHAR_PATTERN}++{EMAIL_DOMAIN_PATTERN}"
_EMAIL_WITH_NAME_PATTERN = rf"[A-Za-z0-9][._%+-]*+{EMAIL_DOMAIN_PATTERN}"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return regexp_replace(text, r"\s+", " ")


def fingerprint(text: Column) -> Column:
    """Normalize a query to upper case, replacing quoted strings and numbers with placeholders."""
    normalized = regexp_replace(text, '"[^"]*+"', "<STRING>")
    normalized = regexp_replace(normalized, "'[^']*+'", "<STRING>")
    normalized = regexp_replace(normalized, r"\d+", "<NUM>")
    return upper(collapse_whitespace(normalized))


def classify_sensitive_data(text: Column) -> Column:
    """Return the highest-severity type of sensitive data in the text, or null if there is none."""
    return first_matching_label(
        [
            ("SSN", text.rlike(SSN_PATTERN)),
            ("CREDIT_CARD", text.rlike(CARD_PATTERN)),
            ("CREDENTIAL", text.rlike(CREDENTIAL_PATTERN)),
            ("EMAIL", text.contains("@") & text.rlike(_EMAIL_PATTERN)),
        ]
    )


def redact(text: Column) -> Column:
    """Fully redact text containing an SSN, card number or credential; otherwise mask emails."""
    return (
        when(text.rlike(SSN_PATTERN), SSN_DETECTED)
        .when(text.rlike(CARD_PATTERN), CARD_DETECTED)
        .when(text.rlike(CREDENTIAL_PATTERN), CREDENTIAL_DETECTED)
        .when(text.contains("@"), _mask_emails(text))
        .otherwise(text)
    )


def redact_guarded(text: Column) -> Column:
    """Mask the first type of sensitive data found, skipping false positives such as order numbers.

    Only one type is masked, so a password is left exposed if the text also contains an SSN.
    ``redact_all`` does not have this limitation.
    """
    has_card = text.rlike(_with_digit_boundaries(CARD_PATTERN)) & ~text.rlike(
        CARD_FALSE_POSITIVE_PATTERN
    )
    has_email = (
        text.contains("@")
        & text.rlike(_EMAIL_WITH_NAME_PATTERN)
        & ~text.rlike(PLACEHOLDER_DOMAIN_PATTERN)
    )
    return (
        when(
            text.rlike(_with_digit_boundaries(SSN_PATTERN)),
            regexp_replace(text, SSN_PATTERN, SSN_MASK),
        )
        .when(has_card, regexp_replace(text, CARD_PATTERN, CARD_MASK))
        .when(has_email, _mask_emails(text))
        .when(text.rlike(CREDENTIAL_OR_API_KEY_PATTERN), CREDENTIAL_DETECTED)
        .otherwise(text)
    )


def redact_all(text: Column) -> Column:
    """Fully redact text containing a credential; otherwise mask all SSNs, card numbers and emails."""
    masked_text = regexp_replace(
        regexp_replace(text, SSN_PATTERN, SSN_MASK), CARD_PATTERN, CARD_MASK
    )
    return (
        when(text.rlike(CREDENTIAL_OR_API_KEY_PATTERN), CREDENTIAL_DETECTED)
        .when(text.contains("@"), _mask_emails(masked_text))
        .otherwise(masked_text)
    )


def preview(text: Column, length: int = 10) -> Column:
    """Redact the text, then truncate it. Truncating first could leak part of a secret."""
    return concat(substring(redact(text), 1, length), lit(REDACTED))


def _with_digit_boundaries(pattern: str) -> str:
    return rf"(?<!\d){pattern}(?!\d)"


def _mask_emails(text: Column) -> Column:
    return regexp_replace(text, _EMAIL_PATTERN, EMAIL_MASK)
