"""Synthetic labelled sentences for training the PII detector when a corpus has no labelled spans.

All values are randomly generated and describe no real person. Each kind of PII appears after a context cue, and also
without one if its format is unambiguous. Sixteen-digit numbers count as unambiguous even with an invalid checksum.
Hard negatives appear both without a cue and after a non-PII cue.
"""

from __future__ import annotations

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.llm.pii_candidates import GIVEN_NAMES, NON_NAME_WORDS

LABELLED_TEXT_SCHEMA = (
    "struct<text string, spans array<struct<kind string, start int, end int>>>"
)

# In a template, '{d4}' expands to four characters from ALPHABETS['d'], and '{name}' to a word from WORD_LISTS['name'].
ALPHABETS = {
    "d": string.digits,
    "n": "12345678",
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "m": string.ascii_letters + 2 * string.digits,
}
WORD_LISTS = {
    "name": "anna ben chloe david elena farid grace hugo ines jörg kim lucía",
    "given": GIVEN_NAMES.replace("|", " "),
    "body": NON_NAME_WORDS.replace("|", " "),
    "site": "example mailbox postbox webnet campus",
    "ending": "com org net de fr es",
    "month": "January March April June July September October December",
    "place": "Maple Church Station Mill Victoria Harbour Linden Garten Berg",
    "street": "Street St Road Avenue Ave Lane Drive Way",
    "title": "Best Great Annual Easy Little World Games Report Ideas Tips Things Awards",
    "word": "the and with from then was our that some more here when und mit dann les pour avec los para que",
}

# Per kind: context cues, templates that are unambiguous without a cue, and templates that require one.
PII_TEMPLATES = {
    "email": (
        "email:|write to|contact|mail me:|reach me under|correo",
        "{name} [at] {site} [dot] {ending}|{name}.{name}(at){site}.{ending}|{name}{d2} at {site} dot {ending}"
        "|{name} @ {site}.{ending}|{name}.{d2}@{site}.{ending}|{name}@{site}.{ending}",
        "{name}.{name} at {site}.{ending}",
    ),
    "ip": (
        "IP|client|login from|connected as|device|MAC",
        "2001:{h3}:{h4}::{h4}:{h3}|2{h3}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}|fe80::{h4}:{h4}"
        "|{H2}:{H2}:{h2}:{H2}:{d2}:{H2}",
        "2001:{h3}::{n1}",
    ),
    "card": (
        "card|card number:|Visa|paid by credit card|Kreditkarte|carte bancaire|tarjeta",
        "4{d3}.{d4}.{d4}.{d3}{luhn}|5{d14}{luhn}|4{d3} {d4} {d4} {d3}{luhn}|37{d12}{luhn}|{d4} {d4} {d4} {d4}"
        "|{d16}",
        "4{d12}|{d4}-{d4}-{d4}-{d4}|37{d2} {d6} {d5}",
    ),
    "phone": (
        "phone:|Tel.|call me on|mobile|fax|my cell number is|Telefon|téléphone|llame al",
        "({n1}{d2}) {d3}-{d4}|{n1}{d2}-{d3}-{d4}|{n1}{d2}.{d3}.{d4}|0{d2} {d4} {d4}|0{n1} {d2} {d2} {d2} {d2}"
        "|0{d3}/{d7}|+{n2} {d3} {d4}|+{n1} ({d3}) {d3}-{d4}|0{d4} {d6}",
        "{n1}{d9}|{d3}-{d4}|0{d10}|{n1}{d2} {d3} {d3}|{d4} {d4}",
    ),
    "ssn": (
        "SSN|social security number|taxpayer number:|national ID",
        "{n3}-{n2}-{n4}",
        "{n3}{d6}|{n3} {d2} {d4}",
    ),
    "iban": (
        "IBAN|account|transfer it to|Konto|cuenta",
        "DE{check}{d18}|FR{check} {d4} {d4} {d4} {d4} {d4} {d3}|GB{check} {u4} {d4} {d4} {d4} {d2}|NL{check}{u4}{d10}",
        "ES{d22}|DE{d2} {d4} {d4} {d4} {d4} {d2}",
    ),
    "secret": (
        'password:|the password is|api_key=|secret = "|access token:|Authorization: Bearer|PASSWORD=|auth_token: "',
        "sk_live_{d1}{m23}|ghp_{d1}{m35}|AKIA{u8}{d2}{u6}",
        "{d1}{h31}|{d1}{h39}|{d1}{H31}|{d1}{m31}|{m40}{d1}==|{name}{d4}|{u1}{l5}{d2}!|{m7}{d1}#{m3}",
    ),
    "birthdate": (
        "born|born on|date of birth:|DOB|birthday is|geboren am|née le|nacimiento",
        "",
        "19{d2}-0{n1}-1{d1}|2{n1}.0{n1}.19{d2}|{n1}/1{d1}/19{d2}|1{d1} {month} 19{d2}|{month} {n1}, 200{d1}",
    ),
    "address": (
        "lives at|address:|ship to|deliver to|wohnt in der",
        "{n1}{d2} {place} {street}|{n1} {place} {place} {street}|{n1}{d3} {title} {street}|{place}straße {n2}"
        "|{place}weg {n1}",
        "",
    ),
    "name": (
        "Mr.|Mrs|Ms.|Dr.|Dear|Dear Prof.|my name is|Name:|signed by|Herr|Frau|Madame|Señora|me llamo",
        "{given} {u1}{l5}|{given} {u1}. {u1}{l7}|{given} van {u1}{l3}|{given} {given} {u1}{l4}-{u1}{l6}",
        "{u1}{l4} {u1}{l7}|{u1}{l5}|{u1}{l2}",
    ),
}

# Negative examples, in the same structure. The last group of templates would look like PII without a cue.
NON_PII_TEMPLATES = (
    "order|order number:|invoice no.|tracking number|serial|ISBN|SKU|part|ticket|ref.|version|build|commit|sha256:"
    "|checksum =|timestamp|total|published|updated on|Bestellung",
    "{n1}{d6}|{n1}{d8}|{n1}{d9}|{n1}{d12}|978-{d1}-{d3}-{d5}-{d1}|{n1} {d3} {d3}|{n2}.{d3}.{d3}|${n1}{d7}|{d3}.{d6}"
    "|19{d2}-20{d2}|20{d2}-0{n1}-1{d1}|2{n1}.0{n1}.19{d2}|{n1}/1{d1}/20{d2}|1{d1} {month} 19{d2}|{month} {n1}, 20{d2}"
    "|1{d1}:3{d1}:0{d1}|20{d2}-0{n1}-1{d1} 1{d1}:3{d1}:0{d1}|{d1}{h39}|{d1}{h31}|{h8}-{h4}-{h4}-{h4}-{h12}"
    "|{n1}{d1} {title} {title}|20{d2} {place} {title}|https://{site}.{ending}/{word}/{d4}/{word}-{word}-{d2}"
    "|{word} at {site}.{ending}|{word}={word}{d3}|{word}: {d4}x{d3}|{word}_{word}_{word}_{site}_v{d1}"
    "|{n1}.{d2}.{d4}.{d3}|{d2} {d2} {d1} {d3} {d2} {d1} {d2} {d2}|{n1}{d8} bytes|{word} is {n1}{d5}"
    "|{n1}{d17}|{word} @{site}.{l8}",
    "{d16}|{d4}-{d4}-{d4}-{d4}|{d4} {d4} {d4} {d4}|{n3}-{d3}-{d4}|{n3}-{n2}-{n4}|{u2}{d18}|{d1}{m23}",
)
# Decimals, lists, institutions, and code identifiers and expressions, which are negatives even after a PII cue.
ALWAYS_NON_PII_TEMPLATES = (
    "{d1}.{d9}|{d1}.{d15}|{d2}.{d13}|+{d8}.{d1}|{n1}000000000000000|{d1}  {d1} -{d1}  {d1}  {d1}  {d1}  {d1}"
    "|{u5}_{u4}_{u7}{d1}|{u6}{d1}_{u10}|_{l5}_{l4}{d2}_{l7}|{site}[{d1}]|{site}[{d1}].{word}|{l7}({d2})"
    "|{site}.{l3}{d3}({word})|{l4}_{l3}{d2}|{body}|{given} {body}|{given} {u1}{l5} {body}"
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences as ``text``, labelled with their PII ``spans``. Half contain no PII."""
    rng = random.Random(seed)
    examples = [
        _generate_example(rng, rng.choice(list(PII_TEMPLATES)) if index % 2 else None)
        for index in range(count)
    ]
    examples_array = F.from_json(
        F.lit(json.dumps(examples)), f"array<{LABELLED_TEXT_SCHEMA}>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(examples_array))


def _generate_example(rng: random.Random, kind: str | None) -> dict[str, object]:
    cues, unambiguous, ambiguous = (
        [*filter(None, options.split("|"))]
        for options in PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)
    )
    if not kind and rng.random() < 0.4:
        cues = rng.choice([*PII_TEMPLATES.values()])[0].split("|")
        unambiguous = ALWAYS_NON_PII_TEMPLATES.split("|")
        ambiguous = []
    has_cue = not unambiguous or rng.random() < 0.6
    value = _fill_template(
        rng, rng.choice(unambiguous + ambiguous if has_cue else unambiguous)
    )
    prefix = _fill_template(rng, "{word} " * rng.randint(0, 6))
    if has_cue:
        cue = rng.choice(cues)
        prefix += (
            cue
            if cue.endswith(('"', "="))
            else _fill_template(rng, cue + rng.choice([" ", " ", " ", " {word} "]))
        )
    elif rng.random() < 0.3:
        prefix += _fill_template(
            rng, rng.choice(['"', '{title}("', "{word}: ", '{l5} = "'])
        )
    suffix = '"' * prefix.endswith('"') + _fill_template(
        rng, rng.choice(["", ",", ""]) + " {word}" * rng.randint(0, 4)
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        name, length = match.groups()
        if length:
            return "".join(rng.choices(ALPHABETS[name], k=int(length)))
        return rng.choice(WORD_LISTS[name].split()) if name in WORD_LISTS else match[0]

    return _with_check_digits(
        re.sub(r"\{([A-Za-z]+)(\d*)\}", fill_placeholder, template)
    )


def _with_check_digits(value: str) -> str:
    if "{luhn}" in value:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return value.replace("{luhn}", str(-total % 10))
    if "{check}" in value:
        country, account = value.replace(" ", "").split("{check}")
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{country}00")
        )
        return value.replace("{check}", f"{98 - number % 97:02d}")
    return value
