"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from seatgauge.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": "ka ki ku ta to mi no ra shi ya".split(),
    "sv": "sve rig öl ström berg ång fjä ll sk dt".split(),
    "ру": "по ра ст ов ни ко ль ще жи да".split(),
}
# Names that collide with the operators' internal columns, including case variants, and names that need quoting.
CONFLICTING_COLUMNS = (
    "_fields _found _place _PLACE _lane _first _id _salt _rate _level0 _fingerprint row rank digest key "
    "label document pieces lines count a.b"
).split()


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, lang="ka"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_df(spark, rows, schema)


def make_texts_df(spark, texts):
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_rows():
    """Return typical documents plus edge cases: nulls, blanks, duplicate texts and rows, ties and very long texts."""
    langs = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(n, 20 + 7 * (n % 23), langs[n % 3]),
            langs[n % 3],
            f"site{n % 4}",
        )
        for n in range(90)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "123 !!! 4.5",
        "a",
        "Two Words",
        "two  words",
        "twowords",
        "ÀÉÎ  no break\x1c İstanbul ß ΟΔΟΣ é ́x 😀😀 中文字 \x00 <|endoftext|> it's",
        "same line\n\nsame line\r\nsame line\n \n \nother | line #1\nsame line",
        "la " * 300,
        "x" * 70_000,
        generate_text("long", 30_000),
        rows[3][1],
        f" {rows[3][1]}\n",
        rows[4][1].replace(" ", "\t"),
        rows[22][1] + " extra",
    ]
    rows += [
        (100 + n, text, None if n % 2 else "ka", None if n % 3 else "site0")
        for n, text in enumerate(edge_case_texts)
    ]
    null_id_rows = [
        (None, generate_text("unnamed", 60), "ka", "site1"),
        (None, rows[6][1], None, None),
        (None,) * 4,
    ]
    return (
        rows
        + null_id_rows
        + [
            rows[7],
            rows[7],
            (8, generate_text("reused id", 40), "ka", "site2"),
            (-(2**63), "low", "ka", ""),
        ]
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name != "_place"}
    )


def to_multiset(rows):
    return Counter(map(tuple, rows))
