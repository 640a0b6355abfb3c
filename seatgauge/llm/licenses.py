"""Detect the licence of every file in a directory tree using only DataFrame functions.

Licence notices anywhere in a file, and the full text of licence files, are matched against templates by the cosine
similarity of their sparse TF-IDF vectors. A file without its own licence inherits from the nearest enclosing directory.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatgauge.llm.frames import get_shuffle_partitions, salted_left_join
from seatgauge.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from seatgauge.llm.spans import bind_once
from seatgauge.operators.keyed import with_columns_evaluated_once
from seatgauge.runtime import broadcast_if_small, materialize

# Files with these names are licence files, unless they have a source code or data file extension.
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-._][^/]*)?$"
SOURCE_FILE_PATTERN = (
    r"(?i)\.(c|cc|cpp|cs|css|go|h|hpp|java|[cm]?jsx?|json|kt|lua|m|php|pl|p[my]|pyi|r|rb|rs|scala|sh|sql|swift|toml"
    r"|tsx?|vue|xml|ya?ml)$"
)
# LGPL projects ship their licence in a file with this suffix, alongside the longer GPL that it extends.
LGPL_FILE_PATTERN = r"(?i)[-._]lesser(\.[^/]*)?$"
# A notice consists of lines that match this pattern, with up to NOTICE_GAP_LINES other lines between any two of them.
NOTICE_CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\W+reserved|permission|warrant|distribut|liab(le|ility)|damage"
    r"|public\W+domain|creative\W+commons|\bcc\W*(by|0)\b|terms\W+of"
)
NOTICE_GAP_LINES = 3
# A notice needs more than one cue per this many characters. Sparser passages are prose with incidental matches.
CHARACTERS_PER_CUE = 250
# Matches a statement that a licence does not apply, through the end of the licence name or the clause.
NEGATION_PATTERN = (
    r"(?i)(?:\bnot|n't|\bnever|\bno\s+longer)[\s#*/]++"
    r"(?:(?:be|been|licen[cs]ed|released|distributed|available|offered|provided|published)[\s#*/]++){0,3}"
    r"(?:under|covered\s+by|subject\s+to|(?=the(?:\s+\w+){1,4}\s+licen[cs]e))\b"
    r"((?:[^.,;]|\.(?=\d)){1,80}?"
    r"(?:licen[cs]e\b(?:,?\s*(?:version|v\.?)?\s*\d+(?:\.\d+)?)?|(?=[,;]|\.(?!\d)|\sbut\s|\z)))"
)
# The copyright holder is irrelevant to licence matching.
COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)copyright[ (c)©]*\d{4}.*?(?=all rights|licen[cs]ed|released|$)"
)
# Drop a trailing '.0' so that version 2.0 equals version 2.
NUMBER_PATTERN = r"(\d++(?:\.(?!0\b)\d++)?)(?:\.0\b)?"
TOKEN_PATTERN = r"(\d++(?:\.(?!0\b)\d++)?|\p{L}+)(?:\.0\b)?"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?;])\s+"


class _Cue(NamedTuple):
    """A rare ``term`` at token ``offset`` in a ``template`` of ``length`` tokens.

    A candidate window is created where a ``quorum`` of the template's cues vote for the same start offset.
    ``marks_lines`` is true if ``NOTICE_CUE_PATTERN`` does not match the template.
    """

    term: str
    offset: int
    template: int
    length: int
    quorum: int
    marks_lines: bool


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path`` for each file.

    ``files`` has a slash-separated ``path``, and ``templates`` holds (licence, text) pairs. ``origin`` is
    'license_file' or 'header' for a file's own licence, and 'inherited' if it comes from the licence file at
    ``license_path``. Otherwise it is 'none', and the licence and similarity are null. If a file or directory has
    several licences, the longest match wins; ties go to the name and path that sort last. Any licence takes precedence
    over a bare reservation of rights, and COPYING.LESSER over COPYING. ``similarity`` is the score of a full sentence,
    line, block of lines or licence file if one matches the winning template, and otherwise the score of a
    template-length token window.

    The result is ``UNKNOWN`` for an unmatched licence file, a notice whose version is missing or differs from its
    nearest template's, and a licence mentioned only in a negation. ``UNKNOWN`` blocks inheritance like any licence, so
    a permissive licence in a parent directory cannot replace it. A recognised licence in the same file or directory
    takes precedence over it.

    Any other file with null or empty text inherits its licence. Files with a null path are excluded from inheritance
    in both directions. Duplicate rows are preserved. Only notices are materialized and shuffled, but a text that
    contains one needs about 30 times its size in memory.
    """
    files_with_passages = materialize(
        _with_passages(files, _select_cues(files.sparkSession, templates))
    )
    file_matches = materialize(
        _best_matches(files_with_passages, templates, min_similarity)
    )
    file_metadata = files_with_passages.drop("passages")
    files_with_matches = file_metadata.join(
        file_matches.select("row", F.col("match").alias("own")), "row", "left"
    )

    preferred_match = F.max_by(
        "match", F.struct(F.col("match.path").rlike(LGPL_FILE_PATTERN), "match")
    )
    directory_licenses = (
        file_matches.where("is_license_file")
        .groupBy("directory")
        .agg(preferred_match.alias("match"))
    )
    inherited = _resolve_inherited_licenses(
        files_with_passages.select("directory").distinct(), directory_licenses
    )
    match = F.coalesce("own", "inherited")
    origin = (
        F.when(
            F.col("own").isNotNull(),
            F.when(F.col("is_license_file"), "license_file").otherwise("header"),
        )
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return salted_left_join(
        files_with_matches, inherited, "directory", spread_by="row"
    ).select(
        "doc_id",
        "path",
        match.license.alias("license"),
        match.similarity.alias("similarity"),
        origin.alias("origin"),
        match.path.alias("license_path"),
    )


def _normalise_text(column: str) -> Column:
    return F.replace(F.lower(column), F.lit("licence"), F.lit("license"))


def _tokenize(normalised_text: Column) -> Column:
    return F.regexp_extract_all(normalised_text, F.lit(TOKEN_PATTERN)).alias("tokens")


def _strip_negations(text: Column) -> Column:
    return F.regexp_replace(text, NEGATION_PATTERN, ";")


def _extract_versions() -> Column:
    """Extract the explicit version numbers in ``passage``, falling back to all of its numbers."""
    explicit_versions, all_numbers = (
        F.regexp_extract_all("passage", F.lit(prefix + NUMBER_PATTERN))
        for prefix in (r"(?i)v(?:ersion)?\W*+", "")
    )
    return F.array_distinct(
        F.when(F.size(explicit_versions) > 0, explicit_versions).otherwise(all_numbers)
    )


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template with its ``template`` index, its ``license`` and its text as ``passage``."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    pairs = spark.range(0, 1, 1, 1).select(
        F.posexplode(template_array).alias("template", "pair")
    )
    return pairs.select(
        "template",
        F.col("pair")[0].alias("license"),
        _strip_negations(F.col("pair")[1]).alias("passage"),
    )


def _select_cues(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[_Cue]:
    """Select the sqrt(n) rarest of each template's n bigrams as cues, or its only token if it has no bigrams."""
    lacks_notice_cue = (~F.col("passage").rlike(NOTICE_CUE_PATTERN)).alias("is_unusual")
    template_rows = (
        _create_templates_df(spark, templates)
        .select(_tokenize(_normalise_text("passage")), lacks_notice_cue)
        .collect()
    )
    terms_by_template = [
        [" ".join(pair) for pair in pairwise(row.tokens)] or row.tokens
        for row in template_rows
    ]
    term_counts = Counter(term for terms in terms_by_template for term in terms)
    cues = []
    for template_id, (row, terms) in enumerate(zip(template_rows, terms_by_template)):
        ranked = sorted(
            (term_counts[term], -len(term), offset) for offset, term in enumerate(terms)
        )
        template_fields = (
            template_id,
            len(row.tokens),
            math.ceil(len(terms) ** 0.25),
            row.is_unusual,
        )
        cues += [
            _Cue(terms[offset], offset, *template_fields)
            for *_, offset in ranked[: math.ceil(math.sqrt(len(terms)))]
        ]
    return cues


def _notice_pattern(cues: Sequence[_Cue]) -> str:
    """Extend ``NOTICE_CUE_PATTERN`` with the cues of any templates it does not already match."""
    terms = sorted({cue.term for cue in cues if cue.marks_lines})
    term_patterns = (
        r"[^\p{L}\d]*+".join(map(re.escape, term.split())) for term in terms
    )
    return "|".join(
        [NOTICE_CUE_PATTERN, *(f"(?u:{pattern})" for pattern in term_patterns)]
    )


def _candidate_windows(cues: Sequence[_Cue]) -> Column:
    """Return the ``start`` and ``length`` of each window in ``tokens`` where a quorum of a template's cues align.

    Windows ignore line breaks. A window is skipped if the text is too short to fill more than half of it.
    """

    def to_sql_list(terms: Iterable[str]) -> str:
        return ", ".join(f"'{term}'" for term in sorted(set(terms))) or "NULL"

    # Tokens contain no quotes, so they need no escaping. Bigrams are built only for the few tokens that start a cue.
    hits = F.expr(f"""flatten(array_compact(transform(tokens, (token, place) ->
        CASE WHEN token IN ({to_sql_list(cue.term.split()[0] for cue in cues)}) THEN transform(
            filter(
                array(token, concat(token, ' ', get(tokens, place + 1))),
                term -> term IN ({to_sql_list(cue.term for cue in cues)})
            ),
            term -> named_struct('term', term, 'place', place)
        ) END)))""")
    cues_by_term = defaultdict(list)
    for cue in cues:
        cues_by_term[cue.term].append(cue._asdict())
    cue_schema = "struct<offset int, template int, length int, quorum int>"
    cue_lookup = F.from_json(
        F.lit(json.dumps(cues_by_term)), f"map<string, array<{cue_schema}>>"
    )

    def get_votes(hit: Column) -> Column:
        eligible_cues = F.filter(
            cue_lookup[hit["term"]],
            lambda entry: entry["length"] < 2 * F.size("tokens"),
        )
        return F.transform(
            eligible_cues,
            lambda entry: entry.withField("offset", hit["place"] - entry["offset"]),
        )

    def filter_by_quorum(votes: Column) -> Column:
        return F.filter(
            votes, lambda vote, index: vote == F.get(votes, index + vote["quorum"] - 1)
        )

    def to_window(vote: Column) -> Column:
        start = F.greatest(
            F.least(vote["offset"], F.size("tokens") - vote["length"]), F.lit(0)
        )
        return F.struct(start.alias("start"), vote["length"].alias("length"))

    return F.array_distinct(
        F.transform(
            bind_once(
                F.sort_array(F.flatten(F.transform(hits, get_votes))), filter_by_quorum
            ),
            to_window,
        )
    )


def _with_passages(files: DataFrame, cues: Sequence[_Cue]) -> DataFrame:
    """Replace each file's text with the candidate ``passages`` to match against the templates.

    Candidates are lines with a cue, their sentences with a cue, blocks of such lines, the full text of a licence file,
    negations and token windows. Only windows have a ``room``, which is their size in tokens. Every template has a cue,
    so texts without one are skipped early.
    """
    pattern = _notice_pattern(cues)
    text = F.col("text")
    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN) & ~F.col("path").rlike(
        SOURCE_FILE_PATTERN
    )
    flagged = files.select(
        "doc_id", "path", "text", is_license_file.alias("is_license_file")
    )
    prefiltered = with_columns_evaluated_once(
        flagged, text=F.when(F.col("is_license_file") | text.rlike(pattern), text)
    )
    without_negations = with_columns_evaluated_once(
        prefiltered,
        denials=F.regexp_extract_all(text, F.lit(NEGATION_PATTERN)),
        text=_strip_negations(text),
    )
    tokenized = with_columns_evaluated_once(
        without_negations,
        tokens=_tokenize(_normalise_text("text")),
        lines=F.split(text, "\n"),
    )
    cue_line_numbers = F.transform(
        "lines", lambda line, line_number: F.when(line.rlike(pattern), line_number)
    )
    with_cues = tokenized.withColumn("cues", F.array_compact(cue_line_numbers))

    def find_block_boundaries(direction: int) -> Column:
        def is_boundary(line_number: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get("cues", index + direction) - line_number)
                > NOTICE_GAP_LINES + 1,
                F.lit(True),
            )

        return F.filter("cues", is_boundary)

    blocks = F.zip_with(
        find_block_boundaries(-1),
        find_block_boundaries(1),
        lambda start, end: F.array_join(
            F.slice("lines", start + 1, end - start + 1), "\n"
        ),
    )
    cue_lines = F.transform("cues", lambda line_number: F.get("lines", line_number))
    sentences = F.flatten(
        F.transform(cue_lines, lambda line: F.split(line, SENTENCE_BREAK_PATTERN))
    )
    notices = F.filter(
        F.array_distinct(F.concat(cue_lines, sentences, blocks)),
        lambda notice: F.regexp_count(notice, F.lit(pattern))
        > F.length(notice) / CHARACTERS_PER_CUE,
    )

    def build_passage(
        content: Column,
        window_size: Column = F.lit(None).cast("int"),
        is_denied: bool = False,
    ) -> Column:
        return F.struct(
            content.alias("passage"),
            window_size.alias("room"),
            F.lit(is_denied).alias("is_denied"),
        )

    def extract_window(window: Column) -> Column:
        # Put each token on its own line so COPYRIGHT_HOLDER_PATTERN cannot match the rest of the window as a name.
        return build_passage(
            F.array_join(
                F.slice("tokens", window["start"] + 1, window["length"]), "\n"
            ),
            window["length"],
        )

    full_passages = F.array_compact(
        F.array_union(notices, F.array(F.when(F.col("is_license_file"), text)))
    )
    passages = F.concat(
        F.transform(full_passages, lambda content: build_passage(content)),
        F.transform("denials", lambda content: build_passage(content, is_denied=True)),
        F.transform(_candidate_windows(cues), extract_window),
    )
    directory = F.regexp_extract("path", "(?s)^(.*/)?", 1).alias("directory")
    row_id = F.monotonically_increasing_id().alias("row")
    return with_cues.select(
        row_id,
        "doc_id",
        "path",
        directory,
        "is_license_file",
        passages.alias("passages"),
    )


def _term_weights(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term`` in each ``passage``."""
    key_columns = passages.drop("passage").columns
    tokenized = passages.select(
        *key_columns,
        _tokenize(
            F.regexp_replace(_normalise_text("passage"), COPYRIGHT_HOLDER_PATTERN, "")
        ),
    )
    bigrams = F.transform(
        "tokens",
        lambda token, index: F.concat(token, F.lit(" "), F.get("tokens", index + 1)),
    )
    terms = tokenized.select(
        *key_columns,
        F.explode(F.concat("tokens", F.array_compact(bigrams))).alias("term"),
    )
    return terms.groupBy(*key_columns, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _idf(document_frequency: Column, templates: int) -> Column:
    return 1 + F.log((1 + templates) / (1 + document_frequency))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build each term's ``postings``: the templates containing it, its normalised weight in each, and their L2 norms.

    A template has a ``version`` if its licence name ends in a version number that also appears in its text.
    """
    name_version = F.regexp_extract("license", f"-{NUMBER_PATTERN}$", 1)
    version = F.when(F.array_contains(_extract_versions(), name_version), name_version)
    metadata_columns = {
        "n_tokens": F.size(_tokenize(_normalise_text("passage"))),
        "version": version,
    }
    terms = _term_weights(
        _create_templates_df(spark, templates).withColumns(metadata_columns)
    )
    weight = F.col("tf") * _idf(
        F.count("*").over(Window.partitionBy("term")), len(templates)
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    vectors = terms.withColumn("weight", weight).withColumn("length", l2_norm)
    posting = F.struct(
        "template",
        "license",
        *metadata_columns,
        "length",
        (F.col("weight") / F.col("length")).alias("share"),
    )
    return broadcast_if_small(
        materialize(
            vectors.groupBy("term").agg(F.collect_list(posting).alias("postings"))
        )
    )


def _nearest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Find each ``digest``'s ``nearest`` template, if any. Duplicate passages, such as headers, are scored once."""
    # Passages are small but explode into many terms, so use more partitions than their size alone would produce.
    distinct_passages = passages.select("digest", "room", "passage").distinct()
    repartitioned = distinct_passages.repartition(
        get_shuffle_partitions(passages), "digest"
    )
    terms = _term_weights(repartitioned).join(
        _build_inverted_index(passages.sparkSession, templates), "term", "left"
    )
    weight = F.col("tf") * _idf(
        F.coalesce(F.array_size("postings"), F.lit(0)), len(templates)
    )
    squared_norm, indexed_squared_norm = (
        F.sum(squared_weight).over(Window.partitionBy("digest"))
        for squared_weight in (weight**2, F.when(F.isnotnull("postings"), weight**2))
    )
    # The norm of the unit vector restricted to indexed terms is an upper bound on its cosine similarity.
    unit_vectors = terms.withColumns(
        {
            "unit": weight / F.sqrt(squared_norm),
            "at_best": F.round(F.sqrt(indexed_squared_norm / squared_norm), 6),
        }
    )
    # Skip templates longer than the window, which could match only because the window ends before they differ.
    similarities = (
        unit_vectors.where(F.col("at_best") >= min_similarity)
        .select("digest", "room", "unit", F.inline("postings"))
        .where("room IS NULL OR n_tokens <= room")
        .groupBy("digest", "template", "license", "length", "version")
        .agg(F.round(F.sum(F.col("unit") * F.col("share")), 6).alias("similarity"))
    )
    nearest = F.max(F.struct("similarity", "license", "length", "template", "version"))
    return (
        similarities.where(F.col("similarity") >= min_similarity)
        .groupBy("digest")
        .agg(nearest.alias("nearest"))
    )


def _best_matches(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each file that has one. Licence files always have one."""
    file_columns = ["row", "path", "directory", "is_license_file"]
    digest = F.sha2(F.format_string("%s %s", "room", "passage"), 256)
    passages = files.select(*file_columns, F.inline("passages")).withColumn(
        "digest", digest
    )
    occurrences = passages.withColumn("versions", _extract_versions()).drop("passage")
    matched = salted_left_join(
        occurrences,
        _nearest_templates(passages, templates, min_similarity),
        "digest",
        spread_by="row",
    )

    version_matches = F.isnull("nearest.version") | F.array_contains(
        "versions", F.col("nearest.version")
    )
    license_name = (
        F.when(version_matches & ~F.col("is_denied"), F.col("nearest.license"))
        .otherwise(UNKNOWN)
        .alias("license")
    )
    by_template = matched.where(F.isnotnull("nearest")).groupBy(
        *file_columns, "nearest.template", license_name
    )
    candidates = by_template.agg(
        F.max(F.round(F.col("nearest.similarity") * F.col("nearest.length"), 6)).alias(
            "extent"
        ),
        F.max_by(
            "nearest.similarity", F.struct(F.isnull("room"), "nearest.similarity")
        ).alias("similarity"),
    )
    fallbacks = files.where("is_license_file").select(
        *file_columns, F.lit(UNKNOWN).alias("license")
    )
    grants_rights = (~F.col("license").isin(RIGHTS_RESERVED, UNKNOWN)).alias("grants")
    best_match = F.max(
        F.struct(grants_rights, "extent", "license", "similarity", "path")
    ).alias("match")
    return (
        candidates.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(*file_columns)
        .agg(best_match)
    )


def _resolve_inherited_licenses(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """Return the match each directory has ``inherited`` from its nearest ancestor (or itself) with a licence file."""
    with_parts = directories.withColumn("parts", F.split("directory", "(?<=/)"))
    ancestor_paths = F.transform(
        "parts", lambda _, depth: F.array_join(F.slice("parts", 1, depth), "")
    )
    ancestors = with_parts.select(
        "directory", F.explode(ancestor_paths).alias("ancestor")
    )
    ancestor_licenses = salted_left_join(
        ancestors,
        directory_licenses.withColumnRenamed("directory", "ancestor"),
        "ancestor",
        "directory",
    )
    nearest = F.max_by("match", F.length("ancestor")).alias("inherited")
    return (
        ancestor_licenses.where(F.col("match").isNotNull())
        .groupBy("directory")
        .agg(nearest)
    )
