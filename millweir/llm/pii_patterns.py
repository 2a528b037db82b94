"""Column expressions that detect PII by format: strict rules, and high-recall candidates with features.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds are there only to scan megabytes of digits or
letters in linear time without overflowing the stack; they don't change what the strict rules match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millweir.functions.arrays import bind
from millweir.functions.spans import match_spans, with_quotes

PII_KINDS = ("email", "ip", "card", "phone", "birth_date", "address")
SPANS_SCHEMA = "array<struct<start_pos: int, end_pos: int, kind: string>>"

_BEFORE, _AFTER = 32, 24
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def may_contain_pii(text: Column) -> Column:
    """Check whether any PII pattern could match. This cheap prefilter rules out most texts."""
    return text.rlike(r"[0-9@]") | text.contains("at]") | text.contains("at)")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and a valid Luhn checksum."""

    def is_valid(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            weighted = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return F.when(weighted > 9, weighted - 9).otherwise(weighted)

        positions = F.sequence(F.lit(1), F.length(digits))
        checksum = F.aggregate(
            positions, F.lit(0), lambda acc, position: acc + luhn_term(position)
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return bind(_digits(value), is_valid)


# A pattern and a validator for each kind. Invalid matches are dropped without retrying their substrings.
_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
}


def rule_spans(text: Column) -> Column:
    """Return the leftmost, non-overlapping matches of each strict rule. Spans of different kinds may overlap."""

    def apply_rule(
        kind: str, pattern: str, validator: Callable[[Column], Column]
    ) -> Column:
        matches = bind(
            match_spans(text, pattern), lambda spans: with_quotes(text, spans)
        )
        valid = F.filter(matches, lambda span: validator(span["quote"]))
        return F.transform(
            valid, lambda span: span.dropFields("quote").withField("kind", F.lit(kind))
        )

    return F.concat(*(apply_rule(kind, *rule) for kind, rule in _RULES.items()))


@dataclass(frozen=True)
class _CandidateGenerator:
    """A regex ``pattern`` whose matches are candidates for the given PII ``kind``."""

    kind: str
    pattern: str


_MONTH_PATTERN = r"(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[A-Za-z]{0,6}\.?"
_STREET_TYPE_PATTERN = r"(?i:street|st|road|rd|avenue|ave|lane|ln|drive|dr|way|row|close|court|place|square|boulevard|blvd)\b"
_NAME_PATTERN = r"\p{L}[\p{L}\p{M}'-]{1,40}+"
_HOUSE_NUMBER_PATTERN = r"[0-9]{1,4}+[a-z]?+(?![\p{L}0-9]|[./-][0-9])"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++",
    ),
    _CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}(?:[\h-]?[0-9]{4}){2}[\h-]?[0-9]{1,7}+(?![0-9])"
    ),
    _CandidateGenerator(
        "phone", r"(?<![0-9])[+(]?[0-9](?:[\h().-]{0,2}[0-9]){6,15}(?![0-9])"
    ),
    _CandidateGenerator(
        "birth_date",
        r"(?<![0-9.])[0-9]{1,4}+([./-])[0-9]{1,2}+\1[0-9]{2,4}+(?![0-9]|\.[0-9])",
    ),
    _CandidateGenerator(
        "birth_date",
        rf"\b(?:[0-9]{{1,2}}\h{_MONTH_PATTERN}|{_MONTH_PATTERN}\h[0-9]{{1,2}},?)\h[0-9]{{4}}\b",
    ),
    _CandidateGenerator(
        "address",
        rf"(?<![0-9.-]){_HOUSE_NUMBER_PATTERN}(?:\h{_NAME_PATTERN}){{1,2}}?\h{_STREET_TYPE_PATTERN}",
    ),
    _CandidateGenerator(
        "address",
        rf"(?<![\p{{L}}\p{{M}}]){_NAME_PATTERN}\h{_STREET_TYPE_PATTERN}\h{_HOUSE_NUMBER_PATTERN}",
    ),
    _CandidateGenerator(
        "address",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}]){_NAME_PATTERN}\h{_HOUSE_NUMBER_PATTERN}",
    ),
)

# Context keywords that indicate each kind of PII, followed by those that indicate non-personal numbers and dates.
_CONTEXT_KEYWORDS = (
    r"e-?mail|mail|write|reply|contact",
    r"card|paid|pay|charged?|refund|visa|mastercard|expired",
    r"phone|tel|call|mobile|cell|fax|reach|ring|text|dial",
    r"born|birth|birthday|dob",
    r"address|live[sd]?|moved|send|ship|deliver|came|home",
    r"my|me|i|we|our",
    r"order|invoice|ticket|ref|tracking|parcel|voucher|serial|case|version|isbn|page|chapter",
    r"dated|billed|since|until|due|ordered|sent|published",
    r"shop|store|branch|office|depot|warehouse",
)


def candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators, including overlaps, with format and context ``features``."""

    def find_candidates(generator_id: int, generator: _CandidateGenerator) -> Column:
        def add_context_window(span: Column) -> Column:
            start = F.greatest(span["start_pos"] - _BEFORE, F.lit(0)).alias("start_pos")
            candidate = span.withField("kind", F.lit(generator.kind)).alias("span")
            return F.struct(
                start,
                (span["end_pos"] + _AFTER).alias("end_pos"),
                candidate,
                F.lit(generator_id).alias("generator"),
            )

        return F.transform(match_spans(text, generator.pattern), add_context_window)

    def add_features(context: Column) -> Column:
        span = context["span"]
        context_text = context["quote"]
        offset = span["start_pos"] - context["start_pos"]
        length = span["end_pos"] - span["start_pos"]
        parts = F.struct(
            F.substring(context_text, offset + 1, length).alias("value"),
            F.lower(F.left(context_text, offset)).alias("before"),
            F.lower(F.substring(context_text, offset + length + 1, _AFTER)).alias(
                "after"
            ),
        )
        return span.withField(
            "features",
            bind(
                parts,
                lambda bound_parts: _build_features(bound_parts, context["generator"]),
            ),
        )

    contexts = F.concat(
        *(find_candidates(*entry) for entry in enumerate(_CANDIDATE_GENERATORS))
    )
    return F.transform(
        bind(contexts, lambda spans: with_quotes(text, spans)), add_features
    )


def _build_features(parts: Column, generator_id: Column) -> Column:
    value = parts["value"]
    before = parts["before"]
    after = parts["after"]
    format_features = [
        *(generator_id == i for i in range(len(_CANDIDATE_GENERATORS))),
        F.length(value),
        F.length(_digits(value)),
        F.regexp_count(value, F.lit("[0-9]+")),
        F.coalesce(
            F.regexp_substr(value, F.lit(r"\b(?:19|20)[0-9]{2}\b")).cast("int"),
            F.lit(0),
        ),
        _is_card_number(value),
        value.rlike(r"^[+(]"),
        value.rlike(r"\p{Lu}\p{Ll}"),
        value.contains("."),
    ]
    context_features = [
        before.rlike(r"[\p{L}0-9]\z|[0-9].\z"),
        after.rlike(r"^(?:\p{L}|.?[0-9])"),
        *(
            before.rlike(rf"\b(?:{keywords})\b[^\n.!?;,0-9]{{0,16}}\z")
            for keywords in _CONTEXT_KEYWORDS
        ),
        *(
            after.rlike(rf"^[^\n.!?;,0-9]{{0,12}}\b(?:{keywords})\b")
            for keywords in _CONTEXT_KEYWORDS
        ),
    ]
    return F.array(
        *(feature.cast("double") for feature in [*format_features, *context_features])
    )
