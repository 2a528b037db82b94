"""PII types detected from surrounding English context rather than by dictionary lookup."""

from __future__ import annotations

from millweir.operators.findings import EMAIL_ADDRESS, PERSON_NAME, PatternType

_WORD_START = r"(?<![\p{L}0-9])"
_WORD_END = r"(?![\p{L}0-9])"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}[\p{L}\p{M}]*+(?:['-]\p{Lu}[\p{L}\p{M}]*+){0,3}"
_FULL_NAME_PATTERN = (
    rf"{_CAPITALISED_WORD_PATTERN}(?:[ \xA0]{_CAPITALISED_WORD_PATTERN}){{0,2}}"
)
_STREET_PATTERN = rf"(?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:Street|Road|Avenue|Lane|Way|Drive|Square|Boulevard|Court|Place)"
_HOUSE_NUMBER_PATTERN = "[0-9]{1,5}[a-z]?"

_NAME_KEYWORDS = (
    "dear",
    "hello",
    "hi",
    r"(?:mr|mrs|ms|mx|dr|prof)\.?",
    "my name is",
    "signed by",
    "spoke (?:to|with)",
    "passed on to",
    "asked",
    "contact",
    "(?:from|to|cc|attn):",
    "(?:regards|sincerely|thanks),",
)

STREET_ADDRESS = PatternType(
    "STREET_ADDRESS",
    rf"{_WORD_START}(?:{_HOUSE_NUMBER_PATTERN} {_STREET_PATTERN}|{_STREET_PATTERN} {_HOUSE_NUMBER_PATTERN}){_WORD_END}",
)
CARD_NUMBER = PatternType(
    "CREDIT_CARD_NUMBER",
    rf"[0-9](?:[ -]?[0-9]){{12,18}}{_WORD_END}",
    lead_in=r"\b(?i:card)\b[^0-9\n]{0,20}",
)
PHONE_NUMBER = PatternType(
    "PHONE_NUMBER",
    r"[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){5,14}",
    lead_in=r"\b(?i:phone|tel|mobile|fax|call)\b[^0-9+(\n]{0,20}",
)
DATE_OF_BIRTH = PatternType(
    "DATE_OF_BIRTH",
    r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}",
    lead_in=r"\b(?i:born|birth|birthday|dob)\b[^0-9\n]{0,12}",
)
NAME_AFTER_KEYWORD = PatternType(
    PERSON_NAME, _FULL_NAME_PATTERN, lead_in=rf"\b(?i:{'|'.join(_NAME_KEYWORDS)})\s+"
)

ALL_TYPES = (
    EMAIL_ADDRESS,
    STREET_ADDRESS,
    CARD_NUMBER,
    DATE_OF_BIRTH,
    PHONE_NUMBER,
    NAME_AFTER_KEYWORD,
)
