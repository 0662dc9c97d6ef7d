"""Synthetic training examples for teams without their own labelled PII data.

In a template, `#` is a random digit, `%` a hexadecimal digit, `*` a letter or digit, `~` a
lowercase letter, and `?` the Luhn check digit of the preceding digits. All values are synthetic.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    inline,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallystar.llm.pii_patterns import luhn_sum

_ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_lowercase,
}
_NEUTRAL_PREFIXES = [
    "",
    "and then ",
    "see also ",
    "it was ",
    "siehe ",
    "voir aussi ",
    "entre ",
]
_PHONE_PREFIXES = ["phone: ", "Tel. ", "call me on ", "mobile ", "Fax: "]
_PAYMENT_PREFIXES = [
    "card number ",
    "Visa: ",
    "paid with card ",
    "account ",
    "tarjeta ",
]
_IDENTITY_PREFIXES = ["SSN: ", "social security number ", "taxpayer "]
_SECRET_PREFIXES = ['token = "', "api_key: ", "secret=", "password is ", "Bearer "]
_RECORD_PREFIXES = ["order ", "invoice no. ", "tracking number ", "serial: ", "ISBN "]
_DIGEST_PREFIXES = ["commit ", "sha1: ", "checksum ", 'version = "']

_PHONE_TEMPLATES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
]
_CARD_TEMPLATES = [
    "4###.####.####.###?",
    "5### #### #### ###?",
    "4##############?",
    "37############?",
]
_GROUPED_DIGIT_TEMPLATES = ["#### #### #### ####", "####-####-####-####"]
_HEX_TEMPLATES = ["%" * 32, "%" * 40, "%" * 64]

# Each group is (PII kind or None for negative examples, value templates, context prefixes).
_TEMPLATE_GROUPS = [
    (
        "email",
        ["~~~~ [at] ~~~~~ [dot] ~~~", "~~~.~~~~(at)~~~~~~.~~"],
        _NEUTRAL_PREFIXES,
    ),
    (
        "ip",
        ["2001:db8:%%%%::%%%:%%%%", "fe80::%%%%:%%%%:%%", ":".join(["%%%%"] * 8)],
        _NEUTRAL_PREFIXES,
    ),
    ("card", _CARD_TEMPLATES, _PAYMENT_PREFIXES + _NEUTRAL_PREFIXES),
    ("card", [*_GROUPED_DIGIT_TEMPLATES, "#" * 16], _PAYMENT_PREFIXES),
    ("phone", _PHONE_TEMPLATES, _PHONE_PREFIXES + _NEUTRAL_PREFIXES),
    ("phone", ["#" * 10, "###-####", "0####/######", "+## ### ###"], _PHONE_PREFIXES),
    ("ssn", ["###-##-####"], _IDENTITY_PREFIXES + _NEUTRAL_PREFIXES),
    ("ssn", ["#" * 9, "### ## ####"], _IDENTITY_PREFIXES),
    (
        "iban",
        ["DE## #### #### #### #### ##", "FR" + "#" * 25, "ES" + "#" * 22],
        ["IBAN ", ""],
    ),
    (
        "secret",
        [*_HEX_TEMPLATES, "#" + "*" * 23, "#" + "*" * 39, "~~_#" + "*" * 30],
        _SECRET_PREFIXES,
    ),
    (
        None,
        ["20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "19##-20##", "1#:3#:0#"],
        ["date ", *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        ["# ### ###", "#.###.###", "#####.##", "#.#######"],
        ["$", "total ", *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        ["#" * n for n in (7, 8, 9, 10, 12, 13, 16)],
        _RECORD_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (
        None,
        [
            *_GROUPED_DIGIT_TEMPLATES,
            "978-#-###-#####-#",
            "###-###-####",
            "RR##########",
        ],
        _RECORD_PREFIXES,
    ),
    (
        None,
        ["## ## ### # ##", "#.##.###.####", "### ### ###"],
        ["version ", *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        [*_HEX_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
        _DIGEST_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (None, ["~~~/~~~~~/20##/~~~~-~~~~~~", "~~~~~~_~~~~~~~~_~~~~_#"], _NEUTRAL_PREFIXES),
]


def generate_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate `count` deterministic examples with `text` and annotated `spans`."""
    field_names = ("kind", "shapes", "leads")
    groups_json = lit(
        json.dumps([dict(zip(field_names, group)) for group in _TEMPLATE_GROUPS])
    )
    groups = from_json(
        groups_json,
        "array<struct<kind:string,shapes:array<string>,leads:array<string>>>",
    )

    def pick(options: Column, salt: Column | str) -> Column:
        return options[pmod(xxhash64("id", lit(salt)), size(options)).cast("int")]

    def fill_char(char: Column, i: Column) -> Column:
        alphabets = create_map(
            *(lit(part) for entry in _ALPHABETS.items() for part in entry)
        )
        return pick(split(coalesce(alphabets[char], char), ""), i)

    sampled_df = spark.range(count).select("id", inline(array(pick(groups, "family"))))
    value = array_join(
        transform(split(pick(col("shapes"), "shape"), ""), fill_char), ""
    )
    parts_df = sampled_df.select(
        "kind", pick(col("leads"), "lead").alias("lead"), value.alias("value")
    )
    check_digit = pmod(-luhn_sum(translate("value", "?", "0")), lit(10)).cast("string")
    span = struct(
        "kind",
        length("lead").alias("start"),
        length(concat("lead", "value")).alias("end"),
    )
    return parts_df.select(
        concat("lead", replace("value", lit("?"), check_digit), lit(" and")).alias(
            "text"
        ),
        array_compact(array(when(col("kind").isNotNull(), span))).alias("spans"),
    )
