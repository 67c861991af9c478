"""Synthetic annotated sentences for training when no labelled PII data is available. All values are random.

Template placeholders: ``#`` is a digit, ``N`` a digit from 2 to 9, ``%`` an integer up to 255, ``~`` a hex digit,
``^`` an uppercase letter or digit, ``?`` any letter or digit, ``*`` a short lowercase word, and a trailing ``!`` the
Luhn check digit.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.columns import complex_literal

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Formats that are PII regardless of context, keyed by PII kind.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "*@*.com",
        "*.##@*#.*.org",
        "* [at] * [dot] net",
        "*(at)*.de",
        "* at * dot com",
        "* @ *.fr",
        "*{at}*.edu",
    ],
    "ip": [
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "%.%.%[.]%",
        "2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~",
        "fe80::~~~~:~~~:~~~~",
    ],
    "card": [
        "4##############!",
        "4### #### #### ###!",
        "52##-####-####-###!",
        "37## ###### ####!",
        "4###.####.####.###!",
    ],
    "phone": [
        "+1 (N##) N##-####",
        "+N# (###) ###-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+44 20 #### ####",
        "+49 N# #######",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
    ],
    "national_id": ["N##-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB## ^^^^ #### #### #### ##",
    ],
    "secret": [
        "AKIA" + "^" * 16,
        "ghp_" + "?" * 36,
        "sk-" + "?" * 32,
        "xoxb-##########-" + "?" * 24,
    ],
}
# Formats that are PII only when preceded by a matching context cue, keyed by PII kind.
_AMBIGUOUS_FORMATS = {
    "email": ["* at *.com", "*.* at *.org"],
    "phone": ["N#########", "N##-####", "N## ### ###"],
    "national_id": ["N########", "N## ## ####"],
    "secret": [
        "~" * 12,
        "~" * 20,
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "?" * 10,
        "?" * 24,
        "*##*#",
        "*#*&#",
    ],
}
_PII_CUES = {
    "email": [
        "email: ",
        "write to ",
        "contact ",
        "reach me: ",
        "Kontakt: ",
        "écrivez à ",
    ],
    "ip": ["from ", "host ", "IP: ", "logged in at "],
    "card": ["card number ", "Visa: ", "paid by card ", "Kreditkarte ", "tarjeta "],
    "phone": [
        "call me on ",
        "phone: ",
        "Tel. ",
        "mobile ",
        "fax ",
        "appelez le ",
        "llame al ",
    ],
    "national_id": ["SSN: ", "social security number ", "taxpayer "],
    "iban": ["IBAN ", "transfer to ", "Konto: "],
    "secret": [
        "password: ",
        "PASSWORD=",
        "my password is ",
        'api_key = "',
        "token=",
        "secret: '",
        "Bearer ",
        "pwd=",
    ],
}
# Formats that resemble PII but are not.
_HARD_NEGATIVE_FORMATS = [
    "20##-0#-1#",
    "1#/0#/19##",
    "2#.0#.20##",
    "19##-20##",
    "20##-0#-2# 1#:3#",
    "1#:3#:0#",
    "#:0#:1#:2#",
    "N ### ###",
    "N#.###.###",
    "#.########",
    "N##.######",
    "978-#-###-#####-#",
    "978##########",
    "1###############",
    "17###########",
    "# # # # # # # #",
    "## ## ### #",
    "19## 19## 20## 20##",
    "N#.#.9##.N##",
    "#####-####",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "*_20##_*",
    "*-*-##",
    "*/*/####",
    "^^^^-####-^^",
    "*#",
    "*###*",
    "* at *.*",
    "* at *.*.*",
    "1Z^^^^##########",
]
_NON_PII_CUES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "version ",
    "serial: ",
    "commit ",
    "sha1=",
    "ref ",
    "part ",
    "id=",
]
_UNITS = [" people", " EUR", " km", " bytes", " views"]
_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate sentences with schema ``ANNOTATED_SCHEMA``, each containing one or two PII or hard-negative values."""
    rng = random.Random(seed)
    sentences = [_generate_sentence(rng) for _ in range(count)]
    return spark.range(1, numPartitions=1).select(
        F.inline(complex_literal(sentences, f"array<struct<{ANNOTATED_SCHEMA}>>"))
    )


def _generate_sentence(rng: random.Random) -> dict:
    text = _fill_template("* " * rng.randrange(5), rng)
    spans = []
    for _ in range(rng.choice([1, 1, 1, 2])):
        kind, cue, template, unit = _sample_value_spec(rng)
        value = _fill_template(template, rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text + cue), "end": len(text + cue + value)}
            )
        text += (
            cue
            + value
            + unit
            + _fill_template(
                rng.choice([" ", ". ", ", * ", "\n", " * * * * * * "]), rng
            )
        )
    return {"text": text, "spans": spans}


def _sample_value_spec(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Sample a value's PII kind (None for non-PII), leading context cue, template and unit suffix."""
    case = rng.choices(["telling", "cued", "uncued", "look_alike"], [4, 2, 2, 3])[0]
    formats = _UNAMBIGUOUS_FORMATS if case == "telling" else _AMBIGUOUS_FORMATS
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in formats.items()
            for template in templates
        ]
    )
    if case in ("telling", "cued"):
        return (
            kind,
            rng.choice(_PII_CUES[kind]) if case == "cued" or rng.random() < 0.4 else "",
            template,
            "",
        )
    cue = rng.choice(["", rng.choice(_NON_PII_CUES)])
    unit = rng.choice(["", "", "", rng.choice(_UNITS)])
    return (
        None,
        cue,
        template if case == "uncued" else rng.choice(_HARD_NEGATIVE_FORMATS),
        unit,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    value = ""
    for symbol in template:
        if symbol == "*":
            value += "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        elif symbol == "%":
            value += str(rng.randrange(256))
        elif symbol == "!":
            reversed_digits = [
                int(digit) for digit in reversed(value) if digit.isdigit()
            ]
            value += str(
                -sum(
                    sum(divmod(digit * (2 - i % 2), 10))
                    for i, digit in enumerate(reversed_digits)
                )
                % 10
            )
        else:
            value += rng.choice(_ALPHABETS.get(symbol, symbol))
    return value
