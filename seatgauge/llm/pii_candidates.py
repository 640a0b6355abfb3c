"""Rule-based PII detection, candidate span generation, and feature extraction for the PII classifier.

All regex quantifiers are possessive or bounded, and a match can only begin at the start of a run of its characters.
This prevents catastrophic backtracking and stack overflows on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatgauge.llm.spans import bind_once, find_match_spans, with_span_extractor

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birthdate", "address", "name")
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 12

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": r"ip|host|client|login|logged|connect|device|mac\b",
    "card": r"card|visa|master|amex|credit|debit|cc\b|karte|kredit|carte|tarjeta",
    "phone": r"phone|tel[eé.: ]|tél|call|mobile|cell|fax|dial|text|whatsapp|handy|ruf|appel|llam|móvil",
    "ssn": r"ssn|social|taxpayer|tax id|national id|insurance|sozial",
    "iban": "iban|account|bank|transfer|wire|konto|compte|cuenta",
    "secret": r"pass|pwd|\w*secret|\w*token|\w*key|bearer|auth|credential|kennwort|contraseña|clave",
    "birthdate": r"born|birth|dob\b|d\.o\.b|geb[.ou]|naissance|née? le|naci",
    "address": "address|live|resid|ship|deliver|home|wohn|adresse|direcci",
    "name": r"(?:mrs?|ms|mx|miss|dr|prof|herrn?|frau|mme|madame|monsieur|sra?|señora?|dear|name|signed|llamo)\b",
}
# Context keywords that precede a non-PII number or code.
NON_PII_CUES = (
    r"order|invoice|tracking|serial|isbn|sku|part|item|product|ref|ticket|version|build|release|commit|sha\d*\b|md5"
    r"|hash|checksum|digest|uuid|timestamp|total|price|cost|population|page|publish|updat|due|bestell|factur|pedido"
)
UNITS = (
    r"%|€|(?:usd|eur|euros|dollars|km|kg|ms|bytes|units|people|views|times|am|pm|utc)\b"
)
STREETS = r"\b(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Court|Place|Terrace)\b|\p{Ll} \d+$"

# Honorifics and phrases that can precede a person's name, and common given names, in the same four languages.
TITLES = "Mrs?|Ms|Mx|Miss|Dr|Prof|Herrn?|Frau|Mme|Madame|Monsieur|Sra?|Señora?|Dear"
INTRODUCTIONS = ("name:", "name is", "name ist", "signed by", "me llamo")
GIVEN_NAMES = (
    "Ahmed|Alexander|Alice|Ana|Andrea|Andreas|Andrew|Anna|Anne|Antonio|Barbara|Brian|Carlos|Carmen|Catherine|Charles"
    "|Christine|Christopher|Claire|Daniel|David|Diego|Elena|Elizabeth|Emily|Emma|Eric|Fatima|Francisco|François|George"
    "|Hannah|Hans|Helen|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John|Jorge|José|Joseph|Juan|Julia"
    "|Jürgen|Karen|Kevin|Klaus|Laura|Linda|Lisa|Lucía|Luis|Manuel|Margaret|Maria|María|Marie|Mary|Matthew|Michael"
    "|Michel|Miguel|Mohammed|Monika|Nathalie|Nicolas|Olivia|Pablo|Patricia|Paul|Pedro|Peter|Philippe|Pierre|Rachel"
    "|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Stephen|Steven|Susan|Thomas|Ursula|William|Wolfgang"
)
# Capitalised words that refer to a role, institution or place rather than a person.
NON_NAME_WORDS = (
    "Sir|Madam|All|Customer|Colleague|Friend|Reader|Member|User|Editor|President|Manager|Team|Service|Support|Company"
    "|Group|Inc|Ltd|Bank|Foundation|Institute|University|College|School|Hospital|Museum|Library|Hotel|Airport|Station"
    "|Stadium|Bridge|Center|Centre|Island|County|City|Street|Avenue|Award|Prize"
)
_NAME_PREFIX = "|".join(
    [
        rf"(?:{TITLES})\.?",
        *(f"(?i:{phrase[0]}){phrase[1:]}" for phrase in INTRODUCTIONS),
    ]
)
_NAME_WORD = (
    r"(?:Ma?c|[OD]')?\p{Lu}\p{Ll}{1,20}+(?:-\p{Lu}\p{Ll}{1,20}+)?(?![\p{L}\d_])"
)
_NEXT_NAME_WORD = rf"(?: (?:\p{{Lu}}\. |v[ao]n (?:de[rn] )?|de (?:la )?)?{_NAME_WORD})"

# Format patterns matched against a candidate's text, one feature each.
FORMATS = {
    "date": r"^(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{2,4})\b",
    "phone": r"^\(\d{2,5}\)|^(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}$|^(?:\+|0)\d*[ ./-]",
    "ssn": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "groups_of_four": r"^\d{4}(?:[ .-]\d{4}){3}$",
    "amount": r"^\d{1,3}(?:[ .]\d{3})++$",
    "years": r"^[12]\d{3} ?[/-] ?[12]\d{3}$",
    "hex": r"^[0-9a-fA-F-]++$",
    "prefixed_key": r"^(?:[a-z]{2,4}[_-]){1,2}\w{16}|^AKIA",
    "spelled_marks": r"(?i)[\[(](?:at|dot)[\])]| dot |@",
    "domain_ending": r"(?i)\W(?:com|org|net|edu|gov|[a-z]{2})$",
    "street": STREETS,
    "given_name": rf"^(?:{GIVEN_NAMES})(?!\p{{L}})",
}
# Formats that suggest a false positive: decimals, long runs of one character, paths, identifiers and code fragments.
NON_PII_FORMATS = (
    r"^[+(]?\d++\.\d++$",
    r"(.)\1{6}",
    r"^/|/[a-z]++/",
    r"^(?!.*[A-Za-z\d]{16}).*(?:[A-Za-z]{3}[_-]|[_-][A-Za-z]{3})",
    r"[(\[{<]|=\w|[a-z]\.[a-z_]",
)


@dataclass(frozen=True)
class SpanGenerator:
    """Generates spans of one ``kind`` from ``pattern`` matches that follow the ``lead`` prefix and pass ``check``."""

    kind: str
    pattern: str
    lead: str = ""
    check: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the matches as an array of structs with ``kind``, ``start``, ``end`` and ``value``."""
        matches = find_match_spans(text, self.pattern, self.lead)
        valid_matches = (
            F.filter(matches, lambda span: self.check(span["value"]))
            if self.check
            else matches
        )
        return F.transform(
            valid_matches, lambda span: span.withField("kind", F.lit(self.kind))
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:1?\d?\d|2[0-4]\d|25[0-5])?\z"),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_valid_iban(value: Column) -> Column:
    """Check that the IBAN is 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


BASE_GENERATORS = (
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanGenerator("ip", r"(?<!\d)\d++(?:\.\d++){3}", check=_is_ip_address),
    SpanGenerator("card", r"\d(?:[ -]?\d)++", check=_is_card_number),
    SpanGenerator("phone", r"\+\d[ ().\d-]+\d", check=_is_phone_number),
)

CANDIDATE_GENERATORS = (
    SpanGenerator(
        "email",
        r"(?i)(?<![\p{L}\d._+-])[\p{L}\d._+-]++(?: ?[\[(]at[\])] ?| at | ?@ ?)[\p{L}\d-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\p{L}\d-]++)++",
    ),
    SpanGenerator("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    SpanGenerator("card", r"(?<!\w)\d(?:[ .-]?\d){12,18}(?!\w)"),
    SpanGenerator("card", r"(?<!\w)\d{4}(?:[ .-]?\d{4}){3}(?!\w)"),
    SpanGenerator("phone", r"(?<![\w+])\+?\(?\d(?:[ ()./-]{0,2}\d){6,14}(?!\w)"),
    SpanGenerator(
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    SpanGenerator("ssn", r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    SpanGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)"
    ),
    SpanGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{16,}+={0,2}",
    ),
    SpanGenerator(
        "secret",
        r"""(?=[^\s"',;\d]{0,63}+\d)[^\s"',;]{6,}+""",
        lead=r"""(?:[:=] ?| is )["']?""",
    ),
    SpanGenerator(
        "birthdate",
        r"(?<!\w)(?:\d{1,4}[./-]\d\d?[./-]\d{2,4}|\d\d?\.? \p{L}{3,10} [12]\d{3}|[A-Z][a-z]{2,8} \d\d?, \d{4})(?!\w)",
    ),
    SpanGenerator("address", r"(?<!\w)\d{1,5}(?: \p{Lu}\p{Ll}{1,20}+){2,4}"),
    SpanGenerator(
        "address",
        r"\p{Lu}\p{Ll}{2,20}(?:straße|strasse|weg|platz|gasse|allee) \d{1,4}(?!\d)",
    ),
    SpanGenerator(
        "name",
        f"{_NAME_WORD}{_NEXT_NAME_WORD}{{0,2}}",
        lead=rf"(?<!\p{{L}})(?:(?:{_NAME_PREFIX}) ){{1,4}}+",
    ),
    SpanGenerator(
        "name", rf"(?=\p{{Lu}})(?<![\p{{L}}-])(?:{GIVEN_NAMES}){_NEXT_NAME_WORD}{{1,3}}"
    ),
)


def base_spans(text: Column) -> Column:
    """Return spans identified by format alone: email and IPv4 addresses, card and international phone numbers."""
    return _generate_spans(text, BASE_GENERATORS, may_hold_email=text.contains("@"))


def candidate_spans(text: Column) -> Column:
    """Return possibly overlapping candidate spans, each with its ``features`` in ``feature_directions`` order."""

    def extract_features(
        spans: Column, extract_text: Callable[[Column, Column], Column]
    ) -> Column:
        def with_context(span: Column) -> Column:
            before = F.lpad(
                F.lower(extract_text(span["start"] - CONTEXT_BEFORE, span["start"])),
                CONTEXT_BEFORE,
                " ",
            )
            after = F.lower(extract_text(span["end"], span["end"] + CONTEXT_AFTER))
            return span.withField("before", before).withField("after", after)

        def with_features(span: Column) -> Column:
            features = F.array(
                *[value.cast("double") for value, _ in _span_features(span)]
            ).alias("features")
            return F.struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")], features
            )

        return F.transform(F.transform(spans, with_context), with_features)

    def extract_features_if_nonempty(spans: Column) -> Column:
        spans_with_features = with_span_extractor(
            text, lambda extract_text: extract_features(spans, extract_text)
        )
        return F.when(F.size(spans) > 0, spans_with_features).otherwise(F.array())

    return bind_once(
        _generate_spans(
            text, CANDIDATE_GENERATORS, may_hold_email=text.rlike(r"\.\S|(?i:dot)")
        ),
        extract_features_if_nonempty,
    )


def feature_directions() -> list[int]:
    """Return each feature's monotonic constraint on the PII score: 1 increasing, -1 decreasing, 0 unconstrained."""
    return [direction for _, direction in _span_features(F.col("span"))]


def _generate_spans(
    text: Column, generators: tuple[SpanGenerator, ...], may_hold_email: Column
) -> Column:
    """Run the generators behind cheap prefilters that skip slow regexes. All kinds but email and name need a digit."""
    prefilters = {
        "email": may_hold_email,
        "name": _may_contain_name(text),
        "number": text.rlike("[0-9]"),
    }
    spans_by_group: dict[str, list[Column]] = {}
    for generator in generators:
        group = generator.kind if generator.kind in prefilters else "number"
        spans_by_group.setdefault(group, []).append(generator.spans(text))
    group_matches = [
        F.when(prefilters[group], F.concat(*spans))
        for group, spans in spans_by_group.items()
    ]
    return F.concat(*[spans.otherwise(F.array()) for spans in group_matches])


def _may_contain_name(text: Column) -> Column:
    """Return true for any text with a name candidate. Word lists are only checked at consecutive capitalised words."""
    name_start_pattern = (
        rf"[A-Z]\p{{Ll}}++(?=\.? (?:\p{{Lu}}|v[ao]n |de ))(?<={TITLES}|{GIVEN_NAMES})"
    )
    return reduce(
        or_,
        [text.contains(phrase[1:]) for phrase in INTRODUCTIONS],
        text.rlike(name_start_pattern),
    )


def _span_features(span: Column) -> list[tuple[Column, int]]:
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def distance_to(cue: str) -> Column:
        return F.length(F.regexp_replace(before, rf"(?s)\A.*(?<!\p{{L}})(?:{cue})", ""))

    kind_cue_distance = F.coalesce(
        *[F.when(kind == name, distance_to(cue)) for name, cue in CUES.items()]
    )
    has_valid_checksum = F.when(kind == "iban", _is_valid_iban(value)).otherwise(
        _is_card_number(value)
    )
    return [
        *((kind == name, 0) for name in KINDS),
        *((value.rlike(pattern), 0) for pattern in FORMATS.values()),
        *(
            (F.regexp_count(value, F.lit(char_class)), 0)
            for char_class in (r"\d", r"\p{Lu}", r"\p{Ll}", ":", r"[^\w:]")
        ),
        (F.regexp_count(value, F.lit(r"\d\p{L}|\p{Ll}\p{Lu}")), 0),
        (F.length(value), 0),
        (value.rlike("|".join(NON_PII_FORMATS)), -1),
        (value.rlike(rf"\b(?:{NON_NAME_WORDS})s?\b") & (kind == "name"), -1),
        (has_valid_checksum, 1),
        (kind_cue_distance, -1),
        (distance_to(NON_PII_CUES), 1),
        (before.rlike(r"[$€£] ?\z") | after.rlike(rf"\A ?(?:{UNITS})"), -1),
        (before.rlike(r"(?:\d[ .,-]?|[\p{L}/])\z") | after.rlike(r"\A[ .,:-]?\d"), -1),
    ]
