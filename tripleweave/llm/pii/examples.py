"""Synthetic labeled sentences for training a PII model when no annotated corpus is available."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    get,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

# Format placeholders, each replaced with one random character. A trailing "!" is the Luhn check digit.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_CONTEXTS = (
    "{}",
    "and then {} was noted",
    "see {}, as before",
    "it is {}.",
    "({})",
    "value: {}",
)
_NON_PII_CONTEXTS = (
    "order {} shipped",
    "invoice no. {}",
    "serial: {}",
    "tracking {}",
    "ref {}.",
    'sku = "{}"',
    "ticket #{}",
)
_CARD_CONTEXTS = (
    "card number {}",
    "Visa: {}",
    "paid by credit card {}.",
    "debit {} expires",
    'card = "{}"',
)
_PHONE_CONTEXTS = (
    "call {} today",
    "Tel: {}",
    "phone number is {}.",
    "mobile {}",
    "fax: {}",
)
_SECRET_CONTEXTS = (
    'token = "{}"',
    "api_key: {}",
    "Authorization: Bearer {}",
    "password={}",
    "the secret is {}",
    "KEY = '{}'",
)
_DATE_FORMATS = "0#/1#/19##", "1#.0#.20##", "19##-0#-2#", "#/#/19##"
_DIGEST_FORMATS = "%" * 32, "%" * 40, "%" * 64

# Each case is (PII kind or None for a hard negative, value formats, sentence templates).
CASES = (
    (
        "email",
        ("~~~~.~~~~~@~~~~~~.org", "~~~##@~~~~#.~~~~~~~.com", "~~~~~ @ ~~~~~.net"),
        (*_NEUTRAL_CONTEXTS, "email: {}"),
    ),
    (
        "email",
        ("~~~~~ [at] ~~~~~~ [dot] com", "~~~~(at)~~~~~.org", "~~~~~~ at ~~~~~ dot net"),
        (*_NEUTRAL_CONTEXTS, "write to {}"),
    ),
    (
        None,
        ("hosted at ~~~~~~.org", "look at ~~~~.~~~~~.com", "is at ~~~~~.io"),
        ("{} (at) times", "{} @ noon"),
    ),
    (
        "ip",
        (
            "2001:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
            "2a0#:%%%%::%%%%:%%%",
            "fe80::%%%%:%%%%",
        ),
        (*_NEUTRAL_CONTEXTS, "client {} connected"),
    ),
    (
        None,
        ("1#:3#:0#", "#:##:##", "0#:1#:2#:##", "#:#:#"),
        (*_NEUTRAL_CONTEXTS, "timestamp {}", "client left at {}"),
    ),
    (
        "card",
        (
            "4##############!",
            "5### #### #### ###!",
            "4###-####-####-###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ),
        _NEUTRAL_CONTEXTS + _CARD_CONTEXTS,
    ),
    (
        "card",
        ("4##############!", "5##############!"),
        ("{} 12 27", "2024 {}", "{} 192.0.2.1"),
    ),
    ("card", ("4###############", "5### #### #### ####"), _CARD_CONTEXTS),
    (
        None,
        (
            "1###############",
            "9### #### #### ####",
            "0###-####-####-####",
            "8##############",
        ),
        _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS,
    ),
    (
        None,
        ("4###############", "5###############"),
        _NEUTRAL_CONTEXTS[:2] + _NON_PII_CONTEXTS,
    ),
    (
        "phone",
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ### ### ####",
            "+1 (###) ###-####",
            "0## #### ####",
        ),
        _NEUTRAL_CONTEXTS + _PHONE_CONTEXTS,
    ),
    (
        "phone",
        ("##########", "### ### ###", "0###/#######", "1-###-###-####"),
        _PHONE_CONTEXTS,
    ),
    (
        None,
        ("########", "#########", "##########", "############", "####-####"),
        _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS,
    ),
    (None, ("###-###-####", "###-##-####", "####-####-####"), _NON_PII_CONTEXTS),
    (
        None,
        ("### ### ###", "##.###.###", "###.###.###", "1## ### ### ###"),
        (*_NEUTRAL_CONTEXTS, "{} people", "$ {}", "{} bytes", "{}.25", "7.{}"),
    ),
    ("ssn", ("###-##-####",), _NEUTRAL_CONTEXTS),
    (
        "ssn",
        ("###-##-####", "### ## ####", "#########"),
        ("SSN: {}", "social security number {}", "taxpayer {} filed"),
    ),
    (
        "iban",
        (
            "DE## #### #### #### #### ##",
            "FR#########################",
            "NL## BANK #### #### ##",
        ),
        (*_NEUTRAL_CONTEXTS, "IBAN: {}", "to account {}"),
    ),
    (
        None,
        ("AB##^^^^^^^^^^^^", "XK##^^^^^^^^^^^^^^^^"),
        _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS,
    ),
    (
        "birthdate",
        _DATE_FORMATS,
        ("born on {}", "date of birth: {}", "DOB {}", "birthday is {}."),
    ),
    (
        None,
        _DATE_FORMATS,
        (
            *_NEUTRAL_CONTEXTS,
            "published {}",
            "updated: {}",
            "invoice of {}",
            "call on {}",
        ),
    ),
    ("secret", (*_DIGEST_FORMATS, "*" * 23 + "#", "*" * 43 + "#"), _SECRET_CONTEXTS),
    (
        "secret",
        ("AKIA" + "^" * 15 + "#", "ghp_" + "*" * 35 + "#", "sk-" + "*" * 31 + "#"),
        _NEUTRAL_CONTEXTS + _SECRET_CONTEXTS,
    ),
    (
        None,
        (*_DIGEST_FORMATS, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
        (*_NEUTRAL_CONTEXTS, "commit {}", 'checksum = "{}"', "uuid: {}"),
    ),
    (
        None,
        ("~~~~~~_~~~~~~~~_~~~~~_20##", "~~~-~~~~~~~-~~~~~~-~~~~-#", "#" * 24),
        (*_NEUTRAL_CONTEXTS, "key findings in {}"),
    ),
)


def synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text, spans``, each a sentence with one ``CASES`` value, labeled if it is PII."""
    cases = array(
        *(
            struct(
                lit(kind).cast("string").alias("kind"),
                _string_array_literal(formats).alias("formats"),
                _string_array_literal(sentences).alias("sentences"),
            )
            for kind, formats, sentences in CASES
        )
    )
    alphabets = create_map(*(lit(item) for pair in ALPHABETS.items() for item in pair))

    def choose(options: Column, salt: Column) -> Column:
        return get(
            options, pmod(xxhash64(lit(seed), "id", salt), size(options)).cast("int")
        )

    def fill_placeholder(char: Column, pos: Column) -> Column:
        return coalesce(choose(split(try_element_at(alphabets, char), ""), pos), char)

    luhn_candidates_sql = (
        "transform(sequence(0, 9), digit -> replace(draft, '!', string(digit)))"
    )
    valid_number_sql = f"filter({luhn_candidates_sql}, value -> luhn_check(regexp_replace(value, '[^0-9]', '')))[0]"
    return (
        spark.range(count)
        .withColumn("chosen", choose(cases, lit("case")))
        .select(
            "chosen.kind",
            choose(col("chosen.sentences"), lit("sentence")).alias("sentence"),
            concat_ws(
                "",
                transform(
                    split(choose(col("chosen.formats"), lit("format")), ""),
                    fill_placeholder,
                ),
            ).alias("draft"),
        )
        .selectExpr(
            "*",
            f"if(endswith(draft, '!'), {valid_number_sql}, draft) AS value",
            "instr(sentence, '{}') - 1 AS start",
        )
        .selectExpr(
            "replace(sentence, '{}', value) AS text",
            "filter(array(struct(kind, start, start + length(value) AS end)), span -> span.kind IS NOT NULL) AS spans",
        )
    )


def _string_array_literal(values: tuple[str, ...]) -> Column:
    return split(lit("\n".join(values)), "\n")
