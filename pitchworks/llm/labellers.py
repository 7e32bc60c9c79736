"""Candidate PII span detection, and the regex, gazetteer and context labellers that vote on each span."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

LABELLERS = ("regex", "gazetteer", "cue", "counter_cue")

# Gazetteers: common names, street types, email providers and well-known access key prefixes.
GIVEN_NAMES = """
    Ahmed Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma Fatima Hans James Jane Jean Jennifer Jessica John Joseph Juan Julia Karen Klaus Laura Linda Lisa
    Maria Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie
    Susan Thomas Ursula Wei William Yuki
""".split()
FAMILY_NAMES = """
    Anderson Bernard Brown Chen Davis Doe Dubois Fernandez Fischer Garcia Gonzalez Ivanov Jackson Johnson
    Jones Khan Kim Kumar Lee Lopez Martin Martinez Meyer Miller Moore Müller Nguyen Patel Rodriguez Rossi
    Sanchez Sato Schmidt Schneider Silva Singh Smith Taylor Wang Weber Williams Wilson Zhang
""".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo yandex".split()
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context words indicating that the following number or name is not PII.
COUNTER_CUES = frozenset(
    "build checksum commit doi hash invoice isbn md5 order release sha sku version".split()
)

_CONTEXT_CHARACTERS = 32
_CONTEXT_WORD = re.compile(r"[^\W_]+")


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(span: str) -> str:
    return re.sub(r"[^0-9]", "", span)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _make_card_validator(min_digits: int) -> Callable[[str], bool]:
    return lambda span: min_digits <= len(
        digits := _extract_digits(span)
    ) <= 19 and passes_luhn(digits)


def _is_valid_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _make_regex_matcher(pattern: str) -> Callable[[str], bool]:
    compiled = re.compile(pattern)
    return lambda span: bool(compiled.search(span))


class PiiKind(NamedTuple):
    """Detection rules for one type of PII.

    `pattern` finds candidate spans in texts that match the cheaper RE2 prefilter `trigger`. The regex
    labeller votes using `well_formed`, the gazetteer using `listed`, and the context labeller using the
    `cues` that precede a span. `prior` is the expected fraction of candidates that are PII. For a
    `certain` type, a span is reported if and only if it is well formed.
    """

    name: str
    trigger: str
    pattern: str
    well_formed: Callable[[str], bool] | None
    listed: Callable[[str], bool] | None
    cues: str
    prior: float = 0.5
    certain: bool = False


_MAIL_CUES = "contact email mail mailto reach write"
_CARD_CUES = "amex card credit debit mastercard visa"
_PHONE_CUES = "call cell contact fax mobile phone tel telephone"
_HOST_CUES = "address client host ip ipv6 login"
_CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[4-8]|6[025])"
_NAME_PREFIX_PATTERN = r"(?:Mr|Mrs|Ms|Mx|Dr|Prof)\.?|Dear|[Nn]ame is|[Nn]ame:"
_NAME_PATTERN = r"[A-Z][a-zß-ÿ]{1,30}"

PII_KINDS = (
    # The domain is optional to keep the search linear; matches without one then fail `well_formed`.
    PiiKind(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda span: "@" in span,
        _make_regex_matcher(f"@{_regex_alternation(MAIL_PROVIDERS)}"),
        _MAIL_CUES,
        0.95,
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _make_regex_matcher(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
        ),
        _make_regex_matcher(r"^(?!10\.|127\.|192\.168\.)"),
        _HOST_CUES,
        0.9,
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){15}",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16),
        _make_regex_matcher(_CARD_ISSUER_PATTERN),
        _CARD_CUES,
        0.9,
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(_extract_digits(span)) <= 15,
        None,
        _PHONE_CUES,
        0.9,
        certain=True,
    ),
    PiiKind(
        "spelled_email",
        r"[\[( ]dot[\]) ]",
        r"\b[\w.+-]{1,64}+ ?[\[( ]at[\]) ] ?[\w-]{1,63}+(?: ?[\[( ]dot[\]) ] ?[\w-]{2,63}+){1,4}",
        _make_regex_matcher(
            rf"(?:[\[(]| at {_regex_alternation(MAIL_PROVIDERS)}).*\W(?:com|org|net|edu|gov|[a-z]{{2}})$"
        ),
        _make_regex_matcher(rf"\W{_regex_alternation(MAIL_PROVIDERS)}\W"),
        _MAIL_CUES,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _is_valid_iban,
        _make_regex_matcher("^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)"),
        "account bank iban transfer",
        0.6,
    ),
    PiiKind(
        "other_card",
        r"[0-9](?:[ -]?[0-9]){12}",
        r"\b[0-9](?:[ -]?[0-9]){12,18}\b",
        _make_card_validator(13),
        _make_regex_matcher(_CARD_ISSUER_PATTERN),
        _CARD_CUES,
        0.2,
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _make_regex_matcher(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        None,
        "security social ssn taxpayer",
    ),
    PiiKind(
        "local_phone",
        r"[0-9]{2}\)?[ ./-][0-9]{2}",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}\b",
        _make_regex_matcher(
            r"^\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[.-][0-9]{4}$|^\(?0(?:\D*[0-9]){9,10}$"
        ),
        None,
        _PHONE_CUES,
        0.3,
    ),
    PiiKind(
        "ipv6",
        r"[0-9a-f]::?[0-9a-f]{1,4}:",
        r"(?<![\w:])[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        lambda span: span.count("::") == 1 or span.count(":") == 7,
        _make_regex_matcher("^[23]"),
        _HOST_CUES,
    ),
    PiiKind(
        "birth_date",
        r"[0-9][./-][0-9]{1,2}[./-][0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        None,
        None,
        "birth birthday born dob",
        0.2,
    ),
    PiiKind(
        "secret",
        rf"[0-9][\w-]{{10}}|[\w-]{{10}}[0-9]|{_regex_alternation(KEY_PREFIXES)}[\w-]{{16}}",
        rf"(?a)(?<![\w-])(?=[\w-]{{20}})(?={_regex_alternation(KEY_PREFIXES)}|[A-Za-z_-]*+[0-9])[\w-]++",
        None,
        _make_regex_matcher(f"^{_regex_alternation(KEY_PREFIXES)}"),
        "apikey bearer key passwd password secret token",
        0.35,
    ),
    PiiKind(
        "address",
        rf"[0-9] (?:{_NAME_PATTERN} ){{1,3}}{_regex_alternation(STREET_TYPES)}",
        rf"\b[0-9]{{1,5}} (?:{_NAME_PATTERN} ){{1,3}}{_regex_alternation(STREET_TYPES)}\b",
        _make_regex_matcher("^[1-9]"),
        None,
        "address deliver home lives resides ship",
    ),
    PiiKind(
        "name",
        rf"(?:{_NAME_PREFIX_PATTERN}|{_regex_alternation(GIVEN_NAMES)}) [A-Z][a-zß-ÿ]",
        rf"\b(?:(?:{_NAME_PREFIX_PATTERN}) |(?={_regex_alternation(GIVEN_NAMES)} {_NAME_PATTERN}))({_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}})",
        None,
        _make_regex_matcher(rf"\b{_regex_alternation(FAMILY_NAMES)}\b"),
        "dear dr mr mrs ms mx name patient prof signed",
        0.35,
    ),
)


def find_candidate_spans(kind: PiiKind, text: str) -> Iterator[tuple[int, int]]:
    """Yield the leftmost non-overlapping spans of one PII type, using the pattern's capture group if present."""
    for match in re.finditer(kind.pattern, text):
        if not kind.certain or kind.well_formed(match[0]):
            yield match.span(match.lastindex or 0)


def get_context_words(text: str, start: int) -> list[str]:
    """Return the last three words before a span, lowercased."""
    return _CONTEXT_WORD.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )[-3:]


def votes(kind: PiiKind, span: str, context: list[str]) -> list[int]:
    """Return each labeller's vote: 1 for PII, -1 for not PII and 0 to abstain."""
    validator_votes = [
        0 if validator is None else 2 * validator(span) - 1
        for validator in (kind.well_formed, kind.listed)
    ]
    return [
        *validator_votes,
        int(not set(context).isdisjoint(kind.cues.split())),
        -(not COUNTER_CUES.isdisjoint(context)),
    ]
