"""Regex-based generation of candidate PII spans, and the features used to score them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    exists,
    forall,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
)

from tripleweave.llm.common.columns import let, prefix_scan

KINDS = "email", "ip", "card", "phone", "ssn", "iban", "birthdate", "secret"
_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` that pass ``check``.

    Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs of
    letters or digits. ``trigger`` names a cheap prefilter that must accept any text containing a match.
    """

    kind: str
    pattern: str
    trigger: str = "digit"
    check: Callable[[Column], Column] | None = None


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    return call_function("luhn_check", _digits(value))


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"),
    )


STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ipv4),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=lambda value: length(_digits(value)).between(14, 19)
        & _passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: length(_digits(value)).between(10, 15),
    ),
)

LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )"
        r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z][\w-]*+)++",
        "spelt_address",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", "colons"
    ),
    CandidateGenerator(
        "card", r"(?<!\w)(?:\d{4}(?:[ .-]?\d{4}){3}|\d{4}[ .-]?\d{6}[ .-]?\d{5})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?\d{1,3}[ .-])?(?:\(\d{2,4}\)|\d{2,4})[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
    ),
    CandidateGenerator("ssn", r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "birthdate", r"(?<!\w)(?:\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2})(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{20,}+={0,2}"),
)

# Keywords in the preceding context that indicate a PII type or a non-PII identifier.
CONTEXT_KEYWORDS = {
    "mail": "e-?mail|mail|contact|write|reach",
    "network": "ip|ipv6|client|host|address",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|tel|telephone|mobile|cell|fax|call",
    "identity": "ssn|social security|taxpayer",
    "bank": "iban|account|transfer",
    "birth": "born|birth|birthday|dob",
    "secret": "token|key|apikey|secret|password|bearer",
    "impersonal": "order|invoice|serial|tracking|isbn|ref|sku|ticket|commit|checksum|sha|md5|version|timestamp|uuid",
}


def find_candidate_spans(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return the candidate spans from all generators.

    Each span has ``start`` and ``end`` (code point offsets), ``kind``, ``value``, ``before`` and ``after``.
    """
    triggers = {
        "digit": text.rlike("[0-9]"),
        "at_sign": text.contains("@"),
        "colons": text.contains(":") & text.rlike(r":\p{XDigit}{0,4}:"),
        "spelt_address": exists(
            lit(["@", "[at", "(at", "[dot", "(dot", " dot "]),
            lambda marker: text.contains(marker),
        )
        | text.rlike(r" at [\w-]++\.[A-Za-z]"),
    }
    trigger_flags = struct(
        *(
            triggers[name].alias(name)
            for name in dict.fromkeys(gen.trigger for gen in generators)
        )
    )
    return let(
        trigger_flags,
        lambda flags: concat(
            *(
                _extract_spans(when(flags[gen.trigger], text).otherwise(""), gen)
                for gen in generators
            )
        ),
    )


def features(span: Column) -> dict[str, Column]:
    """Return the model features for a candidate span, as small non-negative integers or booleans."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    char_patterns = {
        "digits": "[0-9]",
        "upper": "[A-Z]",
        "lower": "[a-z]",
        "spaces": " ",
        "dots": r"\.",
        "dashes": "-",
        "colons": ":",
    }
    return {
        **{f"is_{kind}": span["kind"] == kind for kind in KINDS},
        **{
            name: regexp_count(value, lit(pattern))
            for name, pattern in char_patterns.items()
        },
        "length": length(value),
        "class_changes": regexp_count(value, lit("[0-9][A-Za-z]|[a-z][A-Z0-9]")),
        "is_hex": value.rlike(r"^\p{XDigit}+$"),
        "has_brackets": value.rlike(r"[\[(]"),
        "has_plus": value.startswith("+"),
        "has_issuer_digit": value.rlike("^[3-6]"),
        "has_key_prefix": value.rlike("^(AKIA|[a-z]{2,4}[_-])"),
        "ends_in_four_digits": value.rlike(r"\D\d{4}$"),
        "passes_luhn": _passes_luhn(value),
        **{
            f"{name}_cue": before.rlike(f"(?i)(?<![a-z])({keywords})(?![a-z])")
            for name, keywords in CONTEXT_KEYWORDS.items()
        },
        "is_assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "continues_number": before.rlike(r"\d[ .,-]\z") | after.rlike(r"^[ .,-]\d"),
        "is_amount": before.rlike(r"[$€£] ?\z")
        | after.rlike(r"^ ?(%|USD|EUR|bytes|km|units|people)"),
    }


def feature_vector(span: Column) -> Column:
    return array(
        *(least(feature.cast("int"), lit(255)) for feature in features(span).values())
    )


def _extract_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Extract a generator's matches with their offsets and surrounding context.

    Spark does not return match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(generator.kind).alias("kind"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_BEFORE)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_AFTER)).alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(generator.pattern), 0)
    gaps = split(text, generator.pattern)
    spans = let(struct(values.alias("values"), gaps.alias("gaps")), build_spans)
    return (
        F.filter(spans, lambda span: generator.check(span["value"]))
        if generator.check
        else spans
    )
