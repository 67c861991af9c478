"""Regex patterns that generate candidate PII spans, and the features used to score them.

Every pattern runs in linear time and constant stack space: quantifiers are possessive or bounded, and a match can
start only at the beginning of a run of matching characters.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.llm.columns import evaluate_once, prefix_scan

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "national_id", "iban", "secret"]


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Valid matches of a ``base`` pattern are always treated as PII."""

    kind: str
    pattern: str
    base: bool = False


_AT = r"(?: ?@ ?| ?[\[({] ?at ?[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )"
_KEY_CHARACTER = r"[\w+/!#$%&*-]"

GENERATORS = [
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"(?<!\d)\d++(?:\.\d++){3}", True),
    CandidateGenerator("card", r"\d(?:[ -]?+\d)++", True),
    CandidateGenerator("phone", r"\+\d[ ().0-9-]+\d", True),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[a-z\d-]{{1,63}}+(?:{_DOT}[a-z\d-]{{2,63}}+){{1,4}}+",
    ),
    CandidateGenerator("ip", r"(?<![\d.])\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)\d{4}(?:\d{9,15}+|(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?=(?:[ ()./+-]{0,2}+\d){7})\+?\(?\d{1,12}+(?:(?:\) ?| ?\(|[ ./-])\d{1,8}+(?!\d)){0,5}+(?!\w)",
    ),
    CandidateGenerator("national_id", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret",
        rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}*?\d)(?={_KEY_CHARACTER}*?[A-Za-z]){_KEY_CHARACTER}{{8,}}+",
    ),
]

_CONTEXT_CHARACTERS = 32

# Each feature counts a pattern's matches in the span, its preceding context or its following context.
_FORMAT_FEATURES = {
    "digits": r"\d",
    "small_letters": "[a-z]",
    "capitals": "[A-Z]",
    "letters_beyond_hex": "[g-zG-Z]",
    "spaces": " ",
    "dots": r"\.",
    "dashes": "-",
    "colons": ":",
    "double_colons": "::",
    "slashes": "/",
    "underscores": "_",
    "brackets": r"[\[({]",
    "at_signs": "@",
    "spelled_dots": r"(?i)\bdot\b",
    "digit_groups": r"\d+",
    "groups_of_two": r"(?<!\d)\d{2}(?!\d)",
    "groups_of_three": r"(?<!\d)\d{3}(?!\d)",
    "groups_of_four": r"(?<!\d)\d{4}(?!\d)",
    "groups_above_255": r"(?<!\d)(?:25[6-9]|2[6-9]\d|[3-9]\d\d)(?!\d)",
    "years": r"(?<!\d)(?:19|20)\d\d(?!\d)",
    "leading_plus": r"^\+",
    "leading_zero": r"^\(?0",
    "card_issuer": "^(?:4|5[1-5]|3[47]|6011)",
    "key_prefix": "^(?:AKIA|ghp_|sk-|xox[bp]-)",
    "common_domain_ending": r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
}
_BEFORE_FEATURES = {
    "contact_cue": r"(?i)mail|write|contact|reach|kontakt|écri|escrib",
    "phone_cue": r"(?i)phone|call|\bt[eé]l|mobil|fax|ruf|llam|appel",
    "payment_cue": r"(?i)card|visa|amex|karte|carte|tarjeta|iban|account|konto|transfer",
    "identity_cue": r"(?i)\bssn\b|social security|tax ?id|taxpayer",
    "secret_cue": r"(?i)(?:passw\w+|pwd|secret|token|key|bearer|contraseña|mot de passe)(?: is|\W){1,5}$",
    "other_cue": r"(?i)order|invoice|isbn|version|serial|commit|sha\d|checksum|\bref|\bpart|sku|track|model|total",
}
_AFTER_FEATURES = {
    "unit": r"(?i)^ ?(?:%|€|usd|eur|km|kg|bytes|people|views|units)",
    "continued": r"^[./-]\w",
}


def propose(text: Column) -> Column:
    """Return the candidate spans of all generators in a non-null text, excluding invalid base matches.

    Each span is a struct of ``generator``, ``kind``, ``base``, ``start`` and ``end`` (in code points), ``byte_start``,
    ``byte_end``, ``value``, and the ``before`` and ``after`` context. The context never extends into an adjacent match
    of the same generator.
    """

    def run_generators(has_digit: Column) -> Column:
        def run_generator(index: int, generator: CandidateGenerator) -> Column:
            # Skip patterns that require a digit or an at sign when the text has none.
            can_match = (
                has_digit
                if generator.kind != "email"
                else text.contains("@") | (not generator.base)
            )
            matches = F.when(
                can_match, F.regexp_extract_all(text, F.lit(generator.pattern), 0)
            )
            generator_fields = [
                F.lit(value).alias(name) for name, value in generator._asdict().items()
            ]
            return F.struct(
                F.lit(index).alias("generator"),
                *generator_fields,
                matches.alias("found"),
            )

        return F.array(
            *[
                run_generator(index, generator)
                for index, generator in enumerate(GENERATORS)
            ]
        )

    results = F.filter(
        evaluate_once(text.rlike(r"\d"), run_generators),
        lambda result: F.size(result["found"]) > 0,
    )
    spans = F.transform(
        results,
        lambda result: evaluate_once(
            F.split(text, result["pattern"]), lambda gaps: _locate(result, gaps)
        ),
    )
    return F.filter(
        F.flatten(spans),
        lambda span: ~span["base"] | _is_valid(span["kind"], span["value"]),
    )


def extract_span_features(span: Column) -> Column:
    """Return an array of integer features describing a candidate span's format and context."""
    value = span["value"]
    groups = {
        "value": _FORMAT_FEATURES,
        "before": _BEFORE_FEATURES,
        "after": _AFTER_FEATURES,
    }
    return F.array(
        *[
            (span["generator"] == index).cast("int")
            for index, generator in enumerate(GENERATORS)
            if not generator.base
        ],
        F.length(value),
        _passes_luhn(_extract_digits(value)).cast("int"),
        *[
            F.regexp_count(span[field], F.lit(pattern))
            for field, group in groups.items()
            for pattern in group.values()
        ],
    )


def _locate(result: Column, gaps: Column) -> Column:
    """Convert one generator's matches to spans with offsets and context.

    The text alternates gap, match, gap, ..., gap, so each match's end offset is a cumulative sum of their lengths.
    """

    def get_end_offsets(length_func) -> Column:
        lengths = F.transform(
            result["found"], lambda value, i: length_func(gaps[i]) + length_func(value)
        )
        return prefix_scan(lengths, lambda a, b: a + b)

    def build_span(end_offsets: Column, i: Column) -> Column:
        value = result["found"][i]
        return F.struct(
            *[result[name].alias(name) for name in ("generator", "kind", "base")],
            (end_offsets[0] - F.length(value)).alias("start"),
            end_offsets[0].alias("end"),
            (end_offsets[1] - F.octet_length(value)).alias("byte_start"),
            end_offsets[1].alias("byte_end"),
            value.alias("value"),
            F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    return F.transform(
        F.zip_with(
            get_end_offsets(F.length),
            get_end_offsets(F.octet_length),
            lambda a, b: F.array(a, b),
        ),
        build_span,
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = _extract_digits(value)
    octets_valid = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", octets_valid)
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn (mod 10) checksum."""
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), 0)
    checksum_terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(
            checksum_terms, F.lit(0), lambda acc, digit: (acc + digit.cast("int")) % 10
        )
        == 0
    )
