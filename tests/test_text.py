"""Tests for redaction and query fingerprinting. All PII and credentials here are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col

from searchlens.functions import text
from tests.building import create_df
from tests.comparing import collect_as_map

REFERENCE_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def apply_to_texts(spark, transform, texts):
    df = create_df(spark, ({"text": value} for value in set(texts)), "text string")
    return collect_as_map(
        df.withColumn("result", transform(col("text"))), "text", "result"
    )


def test_redact_applies_first_matching_rule(spark):
    expected = {
        "pwd 000-12-3456 4111111111111111": "***SSN_DETECTED***",
        "pwd\n4111 1111-11111111": "***CC_DETECTED***",
        "kim@mail.test TOKENizer": "***CREDENTIAL_DETECTED***",
        "kim@mail.test, lee@mail.test!": "***EMAIL***, ***EMAIL***!",
        "ſecret ١٢٣-٤٥-٦٧٨٩ a@b.c": "ſecret ١٢٣-٤٥-٦٧٨٩ a@b.c",
        None: None,
    }
    assert apply_to_texts(spark, text.redact, expected) == expected


def test_redact_guarded_skips_false_positives(spark):
    expected = {
        "000-12-3456 9000-12-34567 pwd": "***SSN*** 9***SSN***7 pwd",
        "part 9000-12-34567": "part 9000-12-34567",
        "card 4111 1111 1111 1111": "card ***CC***",
        "order number 4111111111111111": "order number 4111111111111111",
        "kim@example.com": "kim@example.com",
        "._@mail.test": "._@mail.test",
        "k._@mail.test ._@mail.test": "***EMAIL*** ***EMAIL***",
        "my API-key": "***CREDENTIAL_DETECTED***",
        "my API\nkey": "my API\nkey",
    }
    assert apply_to_texts(spark, text.redact_guarded, expected) == expected


def test_redact_all_matches_reference_and_is_idempotent(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "bc",
        "1",
        "4111",
        "000-12-",
        "-",
        " ",
        "\n",
        ".",
        "@",
        "@x.yz",
        "_",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]

    def redact_in_python(value):
        value = re.sub(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", "***SSN***", value)
        value = re.sub(r"[0-9]{4}([- ]?[0-9]{4}){3}", "***CC***", value)
        return re.sub(REFERENCE_EMAIL_PATTERN, "***EMAIL***", value)

    redacted = apply_to_texts(spark, text.redact_all, texts)
    assert redacted == {value: redact_in_python(value) for value in texts}
    assert apply_to_texts(spark, text.redact_all, redacted.values()) == {
        value: value for value in redacted.values()
    }


def test_redacts_email_at_end_of_long_text(spark):
    long_prefix = "a" * 1_000_000 + " @ "
    for redact_fn in (text.redact, text.redact_guarded, text.redact_all):
        (result,) = apply_to_texts(
            spark, redact_fn, [long_prefix + "kim@mail.test"]
        ).values()
        assert result == long_prefix + "***EMAIL***"


def test_preview_truncates_after_redaction(spark):
    expected = {
        "id 000-12-3456": "***SSN_DET***REDACTED***",
        "😀" * 11: "😀" * 10 + "***REDACTED***",
    }
    assert apply_to_texts(spark, text.preview, expected) == expected


def test_fingerprint_normalizes_literals_case_and_whitespace(spark):
    expected = {
        "size 42": "SIZE <NUM>",
        " find \"a\n1\"  or\t'b' ": " FIND <STRING> OR <STRING> ",
        "it's 5\"": "IT'S <NUM>\"",
        "straße ٤": "STRASSE ٤",
    }
    assert apply_to_texts(spark, text.fingerprint, expected) == expected
