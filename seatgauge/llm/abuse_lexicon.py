"""Word roles for abuse detection: built-in word lists, plus insults learned from labelled documents."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from seatgauge.llm import transducers as role
from seatgauge.llm.text import (
    EncodedWords,
    normalize_words,
    chunks,
    offsets_to_segment_ids,
    map_text_chunks,
)
from seatgauge.runtime import materialize

# English, German, French and Spanish words by role. The insult and violence lists omit words that are harmless in another
# of these languages, or mostly harmless in their own; those can still be learned from labels. Epithets also apply to things.
WORDS_BY_ROLE = {
    role.INSULT: """asshole bastard bitch cretin dimwit dumbass fool halfwit idiot idiots imbecile jackass jerk loser
        losers lowlife moron morons scum scumbag twat wanker
        abschaum arschloch depp dummkopf mistkerl schwachkopf trottel vollidiot
        abruti connard connasse crétin imbécile salaud salope cabrón gilipollas idiota imbécil pendejo""",
    role.EPITHET: "idiotic moronic pathetic stupid worthless estúpida estúpido",
    role.CURSE: "fuck screw fick jódete emmerde",
    role.VIOLENCE: """behead hurt kill lynch murder rape stab strangle torture
        abstechen erschießen töten umbringen égorger étrangler tuer apuñalar asesinar matar matarte""",
    role.VIOLENCE_OR_SENDING: "shoot",
    role.INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter espèce putain maldito maldita",
    role.INTENT: "will shall gonna going go should i'll we'll i’ll we’ll werde werden vais allons voy vamos",
    role.YOU: "you you're you’re yours du dir tu toi tú eres usted",
    role.YOU_AS_OBJECT: "yourself yourselves dich euch te vous",
    role.YOUR: "your dein deine",
    role.KIN: """family mother mom mum father dad wife husband child children kids son daughter sister brother friends
        familie mutter kinder""",
    role.DETERMINER: "a an the this that these those some another my our ein eine un une una",
    role.QUANTIFIER: "all both each every of",
    role.LINK: """am is are was were be been being have had look sound seem so such too very really just already still
        and bist habe es êtes muy""",
    role.NEGATION: """not no never nobody neither isn't aren't don't doesn't won't wouldn't isn’t aren’t don’t doesn’t
        won’t nicht kein keine nie niemals pas jamais aucun nunca jamás nadie""",
    role.REPORT: """said says called calls wrote writes claimed shouted yelled quoted reported threatened
        sagte nannte schrieb dit traité écrit dijo llamó escribió""",
    role.SPEAKER: "i we i've i’ve we've we’ve ich wir je j'ai j’ai yo",
    role.CONTRAST: "but however yet aber sondern doch mais pero sino",
}

STEM_MARK = "*"
STEM_LENGTHS = (4, 5, 6, 7)
STEM_HANDICAP = 0.01
# A document gives a stem one vote per distinct word with that stem, up to this limit.
MAX_VOTES = 2
# Number of candidate terms collected per pass. This bounds memory and does not affect which terms are accepted.
CANDIDATES_PER_PASS = 8192
# Minimum log-likelihood ratio against the base rate. An insult must also get most of its votes from toxic documents.
MIN_SURPRISE = 11.0
# A toxic document with this many accepted insults counts as covered and no longer votes for other terms.
ENOUGH_INSULTS = 3


@dataclass(frozen=True)
class Lexicon:
    """The built-in word lists plus additional ``insults``: whole words, or stems with a trailing '*' wildcard."""

    insults: tuple[str, ...] = ()

    def roles(self, words: pa.Array) -> np.ndarray:
        """Return the role of each word, ignoring case and surrounding punctuation."""
        normalized = normalize_words(words)
        role_by_word = {
            word: word_role
            for word_role, text in WORDS_BY_ROLE.items()
            for word in text.split()
        }
        word_indices = (
            pc.index_in(normalized, pa.array(role_by_word, normalized.type))
            .fill_null(-1)
            .to_numpy()
        )
        roles = np.array([*role_by_word.values(), role.OTHER], np.uint8)[word_indices]
        learned_insults = pa.array(self.insults, normalized.type)
        for terms in _iter_terms(
            normalized,
            {len(term) - 1 for term in self.insults if term.endswith(STEM_MARK)},
        ):
            roles[
                pc.is_in(terms, learned_insults).to_numpy(zero_copy_only=False)
                & (roles == role.OTHER)
            ] = role.INSULT
        return roles


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn the words and stems that indicate toxicity from materialized documents with a boolean ``label``.

    Duplicates of a toxic text would inflate the score of every word in it, so texts are deduplicated and labelled toxic
    if any copy is. Terms are then accepted greedily, each scored on the toxic texts that earlier terms do not cover.
    Terms are re-ranked after each batch of candidates, until none reaches ``MIN_SURPRISE``.
    """
    distinct_texts = materialize(
        sample.groupBy("text").agg(F.max("label").alias("label"))
    )
    toxic_count, total_count = distinct_texts.agg(
        F.count_if("label"), F.count("*")
    ).first()
    if toxic_count in (0, total_count):
        return Lexicon()
    base_rate = toxic_count / total_count

    def compute_llr(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        return pa.array(
            _log_likelihood_ratio(toxic.to_numpy(), clean.to_numpy(), base_rate)
        )

    # A term only loses votes as texts become covered, so terms below the threshold can be pruned up front.
    overall_llr = F.arrow_udf(compute_llr, "double").asNondeterministic()(
        "toxic", "clean"
    )
    scored = (
        _aggregate_term_votes(distinct_texts)
        .where("toxic > clean")
        .withColumn("overall", overall_llr)
    )
    significant_terms = materialize(scored.where(F.col("overall") >= MIN_SURPRISE))

    accepted = []
    terms = significant_terms
    uncovered = distinct_texts.where("label").withColumn("insults_seen", F.lit(0))
    while candidates := _best_candidates(terms, accepted, base_rate):
        accepted += _select_greedy_cover(
            candidates,
            *_build_term_bitsets(uncovered, [row.term for row in candidates]),
            base_rate,
        )
        if len(candidates) < CANDIDATES_PER_PASS:
            break
        uncovered = _filter_uncovered_texts(distinct_texts, accepted)
        terms = (
            _aggregate_term_votes(uncovered)
            .drop("clean")
            .join(significant_terms.drop("toxic"), "term")
        )
    return Lexicon(tuple(accepted))


def _aggregate_term_votes(texts: DataFrame) -> DataFrame:
    """Sum the votes from ``toxic`` and ``clean`` texts for each ``term``."""
    partial_counts = texts.select("label", "text").mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _best_candidates(
    terms: DataFrame, accepted: list[str], base_rate: float
) -> list[Row]:
    """Return the next batch of terms, best first, that reach ``MIN_SURPRISE`` and overlap no accepted term."""

    def score_terms(names: pa.Array, toxic: pa.Array, clean: pa.Array) -> pa.Array:
        llr = _log_likelihood_ratio(toxic.to_numpy(), clean.to_numpy(), base_rate)
        accepted_terms = pa.array(accepted, names.type)
        is_eligible = llr >= MIN_SURPRISE
        for forms, accepted_forms in zip(
            _iter_terms(names, STEM_LENGTHS), _iter_terms(accepted_terms, STEM_LENGTHS)
        ):
            is_eligible &= ~pc.or_(
                pc.is_in(forms, accepted_terms), pc.is_in(names, accepted_forms)
            ).to_numpy(zero_copy_only=False)
        return pa.array(
            llr * is_eligible * [_term_specificity(name) for name in names.to_pylist()]
        )

    scored = terms.withColumn(
        "merit",
        F.arrow_udf(score_terms, "double").asNondeterministic()(
            "term", "toxic", "clean"
        ),
    )
    ranked = scored.where("merit > 0").orderBy(
        F.desc("merit"), F.desc("overall"), F.desc(F.length("term")), "term"
    )
    return ranked.take(CANDIDATES_PER_PASS)


def _filter_uncovered_texts(
    distinct_texts: DataFrame, accepted: list[str]
) -> DataFrame:
    """Return the toxic texts that are not yet covered, with their votes for accepted terms as ``insults_seen``."""
    insults = tuple(accepted)

    def count_insults(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for vocabulary, text_ids, term_ids, votes in _iter_term_occurrences(texts):
            is_insult = pc.is_in(
                vocabulary, pa.array(insults, vocabulary.type)
            ).to_numpy(zero_copy_only=False)
            np.add.at(counts, text_ids, votes * is_insult[term_ids])
        return pa.array(counts)

    with_counts = distinct_texts.where("label").withColumn(
        "insults_seen", map_text_chunks(count_insults, "long")
    )
    return with_counts.where(F.col("insults_seen") < ENOUGH_INSULTS)


def _build_term_bitsets(
    uncovered: DataFrame, names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed bitset per text and vote, with one bit per term in ``names``, and each text's ``insults_seen``."""

    def encode_bitsets(texts: pa.Array) -> pa.Array:
        has_vote = np.zeros((len(texts), MAX_VOTES, len(names) + 1), bool)
        for vocabulary, text_ids, term_ids, votes in _iter_term_occurrences(texts):
            candidate_ids = (
                pc.index_in(vocabulary, pa.array(names, vocabulary.type))
                .fill_null(-1)
                .to_numpy()[term_ids]
            )
            has_vote[text_ids, :, candidate_ids] = votes[:, None] > np.arange(MAX_VOTES)
        return pa.array(map(bytes, np.packbits(has_vote, axis=2)), pa.binary())

    bitsets, insults_seen = zip(
        *uncovered.select(
            map_text_chunks(encode_bitsets, "binary"), "insults_seen"
        ).collect()
    )
    return np.frombuffer(b"".join(bitsets), np.uint8).reshape(
        len(bitsets), MAX_VOTES, -1
    ), np.array(insults_seen)


def _select_greedy_cover(
    candidates: list[Row],
    bitsets: np.ndarray,
    insults_seen: np.ndarray,
    base_rate: float,
) -> list[str]:
    """Select terms by lazy greedy set cover, stopping once a term outside a full batch could beat the best one left."""
    accepted = []
    heap = [
        (-row.merit, -row.overall, -len(row.term), row.term, row.toxic, i)
        for i, row in enumerate(candidates)
    ]
    cutoff = heap[-1] if len(heap) == CANDIDATES_PER_PASS else (np.inf,)
    while heap and heap[0] <= cutoff:
        _, *tie_breakers, term, cached_toxic, index = heapq.heappop(heap)
        votes = np.count_nonzero(bitsets[:, :, index // 8] & (128 >> index % 8), axis=1)
        toxic = votes[insults_seen < ENOUGH_INSULTS].sum()
        llr = float(_log_likelihood_ratio(toxic, candidates[index].clean, base_rate))
        if llr < MIN_SURPRISE or any(_terms_overlap(term, other) for other in accepted):
            continue
        if toxic < cached_toxic:
            heapq.heappush(
                heap,
                (-llr * _term_specificity(term), *tie_breakers, term, toxic, index),
            )
        else:
            accepted.append(term)
            insults_seen = insults_seen + votes
    return accepted


def _term_specificity(term: str) -> float:
    """Return 1 for a word and slightly less for each shorter stem, so a stem wins only if it covers clearly more."""
    return (
        1 - STEM_HANDICAP * (max(STEM_LENGTHS) + 2 - len(term))
        if term.endswith(STEM_MARK)
        else 1.0
    )


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether either term is a stem that matches every word the other matches."""
    pairs = ((term, other), (other, term))
    return any(
        stem.endswith(STEM_MARK) and covered[:-1].startswith(stem[:-1])
        for stem, covered in pairs
    )


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the log-likelihood ratio (LLR) of a term's votes against the base rate; 0 unless most are toxic."""
    toxic_rate = np.clip(toxic / np.maximum(toxic + clean, 1), 1e-12, 1 - 1e-12)
    llr = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return np.where(toxic_rate > max(base_rate, 0.5), llr, 0.0)


def _iter_terms(words: pa.Array, stem_lengths: Iterable[int]) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null for words no longer than the stem."""
    yield words
    lengths = pc.utf8_length(words)
    for length in stem_lengths:
        longer_words = pc.if_else(pc.greater(lengths, length), words, None)
        yield pc.utf8_replace_slice(
            longer_words, length, np.iinfo(np.int32).max, STEM_MARK
        )


def _iter_term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the vocabulary and parallel arrays of text ids, term ids and votes, for words and for each stem length."""
    words = EncodedWords.of(texts).lettered()
    text_ids, word_ids, _ = _distinct_pairs(
        offsets_to_segment_ids(words.offsets), words.codes
    )
    for terms in _iter_terms(words.distinct, STEM_LENGTHS):
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
        yield encoded.dictionary, *_distinct_pairs(
            text_ids[term_ids >= 0], term_ids[term_ids >= 0]
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return *np.divmod(pairs, 1 << 32), np.minimum(counts, MAX_VOTES)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(batch.take, chunks(batch["text"])):
            is_toxic = chunk["label"].to_numpy(zero_copy_only=False)
            for terms, text_ids, term_ids, votes in _iter_term_occurrences(
                chunk["text"]
            ):
                is_toxic_vote, vote_term_ids = np.repeat(
                    is_toxic[text_ids], votes
                ), np.repeat(term_ids, votes)
                toxic, clean = (
                    np.bincount(vote_term_ids[mask], minlength=len(terms))
                    for mask in (is_toxic_vote, ~is_toxic_vote)
                )
                yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})
