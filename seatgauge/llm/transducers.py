"""A weighted finite-state grammar for abusive clauses.

The input is the sequence of word roles in a clause. Each path marks one word as the *match*, and five small
transducers weight it by context: insults, threats, targets, negation and reported speech. Their composition sums over
all paths in one pass, so a clause's weight is the sum of its match weights. An insult on its own has weight 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Word roles, as assigned by ``abuse_lexicon``. A PAUSE is a comma, colon or dash.
ROLES = range(20)
(
    OTHER,
    INSULT,
    EPITHET,
    CURSE,
    VIOLENCE,
    VIOLENCE_OR_SENDING,
    INTENSIFIER,
    INTENT,
    YOU,
    YOU_AS_OBJECT,
) = ROLES[:10]
YOUR, KIN, DETERMINER, QUANTIFIER, LINK, NEGATION, REPORT, SPEAKER, CONTRAST, PAUSE = (
    ROLES[10:]
)
ABUSIVE_ROLES = (INSULT, EPITHET, CURSE, VIOLENCE, VIOLENCE_OR_SENDING)

# Output symbol that replaces an abusive role on the path that matches it.
MATCH_SYMBOLS = {role: len(ROLES) + i for i, role in enumerate(ABUSIVE_ROLES)}
SYMBOLS = range(len(ROLES) + len(MATCH_SYMBOLS))

SECOND_PERSON_ROLES = (YOU, YOU_AS_OBJECT, YOUR)
# Roles allowed between a subject and its complement: "you are not such a total, stupid ...".
PREDICATE_ROLES = (
    LINK,
    DETERMINER,
    QUANTIFIER,
    INTENSIFIER,
    NEGATION,
    INSULT,
    EPITHET,
    PAUSE,
)
# Window sizes in words: the scope following each cue, and the lookahead for a second-person pronoun after an insult.
INTENT_REACH = 3
ADDRESS_REACH = 4
OBJECT_REACH = 3
NEGATION_REACH = 5
AFTERTHOUGHT_REACH = 2

Arcs = Iterator[tuple[Hashable, int, float]]


@dataclass(frozen=True)
class GrammarWeights:
    """Multipliers applied to a match's weight, one per pattern."""

    intensified: float = 1.25
    threat: float = 2.0
    aimed: float = 2.5
    aimless_epithet: float = 0.5
    aimless_verb: float = 0.05
    negated: float = 0.15
    reported: float = 0.2


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. ``arcs[state][symbol]`` lists (next state, output, weight)."""

    arcs: list[list[tuple[tuple[int, int, float], ...]]]
    final_weights: list[float]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        transition: Callable,
        final_weight: Callable = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from all states reachable from ``start`` via ``transition(state, symbol)``."""
        states, state_ids = [start], {start: 0}

        def get_state_id(state: Hashable) -> int:
            if state_ids.setdefault(state, len(states)) == len(states):
                states.append(state)
            return state_ids[state]

        arcs = [
            [
                tuple(
                    (get_state_id(dest), *arc)
                    for dest, *arc in transition(state, symbol)
                )
                for symbol in SYMBOLS
            ]
            for state in states
        ]
        return cls(arcs, [final_weight(state) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which takes this transducer's output as its input."""

        def transition(state: tuple[int, int], symbol: int) -> Arcs:
            for next_state, intermediate, weight in self.arcs[state[0]][symbol]:
                for other_next_state, output, other_weight in other.arcs[state[1]][
                    intermediate
                ]:
                    yield (next_state, other_next_state), output, weight * other_weight

        return self.explore(
            (0, 0),
            transition,
            lambda state: self.final_weights[state[0]] * other.final_weights[state[1]],
        )

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the total weight of all paths that accept ``symbols`` (the forward algorithm)."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, total in prev_weights.items():
                for next_state, _, weight in self.arcs[state][symbol]:
                    state_weights[next_state] += total * weight
        return sum(
            total * self.final_weights[state] for state, total in state_weights.items()
        )


def build_grammar_transducers(weights: GrammarWeights) -> list[Transducer]:
    """Build the five transducers in application order. Each uses None as its post-match state."""
    return [
        build(weights)
        for build in (
            _build_insult_transducer,
            _build_threat_transducer,
            _build_target_transducer,
            _build_negation_transducer,
            _build_reported_speech_transducer,
        )
    ]


def build_clause_grammar(weights: GrammarWeights) -> Transducer:
    """Compose the five transducers into one."""
    return reduce(Transducer.then, build_grammar_transducers(weights))


def _build_insult_transducer(weights: GrammarWeights) -> Transducer:
    """Optionally match an insult, an epithet or a non-noun curse. The state holds the previous role, if relevant."""

    def transition(prev_role: int | None, symbol: int) -> Arcs:
        if prev_role is None:
            yield None, symbol, 1.0
            return
        yield symbol if symbol in (INTENSIFIER, DETERMINER) else OTHER, symbol, 1.0
        if symbol in (INSULT, EPITHET) or symbol == CURSE and prev_role != DETERMINER:
            yield None, MATCH_SYMBOLS[symbol], (
                weights.intensified if prev_role == INTENSIFIER else 1.0
            )

    return Transducer.explore(OTHER, transition)


def _build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Optionally match a violent verb after an intent cue or as a leading imperative. Accept only one-match paths."""

    def transition(window: int | None, symbol: int) -> Arcs:
        if symbol not in ROLES:
            if window is not None:
                yield None, symbol, 1.0
        elif window is None:
            yield None, symbol, 1.0
        else:
            yield INTENT_REACH if symbol == INTENT else max(window - 1, 0), symbol, 1.0
            if window and symbol in (VIOLENCE, VIOLENCE_OR_SENDING):
                yield None, MATCH_SYMBOLS[symbol], weights.threat

    return Transducer.explore(1, transition, lambda window: float(window is None))


@dataclass(frozen=True)
class _PreMatchState:
    """State before a match: the remaining ``address`` and ``object`` pronoun windows, and the candidate ``subject``."""

    address: int = 0
    object: int = 0
    subject: int = OTHER

    def after(self, symbol: int) -> _PreMatchState:
        is_person = (
            (self.subject, symbol) == (YOUR, KIN)
            or self.subject == YOU
            and symbol in PREDICATE_ROLES
        )
        return _PreMatchState(
            (
                ADDRESS_REACH
                if symbol in SECOND_PERSON_ROLES
                else max(self.address - 1, 0)
            ),
            OBJECT_REACH if symbol == YOU_AS_OBJECT else max(self.object - 1, 0),
            YOU if is_person else symbol if symbol in (YOU, YOUR) else OTHER,
        )

    def aims(self, role: int) -> bool:
        return bool(
            {INSULT: self.address, EPITHET: self.subject == YOU}.get(role, self.object)
        )


@dataclass(frozen=True)
class _PendingTargetState:
    """State after a match that has no target yet: the matched ``role`` and the symbols that ``followed`` it."""

    role: int
    followed: tuple[int, ...] = ()

    def after(self, symbol: int) -> _PendingTargetState | bool:
        """Return whether the match targets a person, or the next state if still undecided."""
        next_state = _PendingTargetState(
            self.role, (*self.followed, OTHER if self.role == INSULT else symbol)
        )
        if self.role == INSULT:
            return (
                symbol in SECOND_PERSON_ROLES
                or len(next_state.followed) < AFTERTHOUGHT_REACH
                and next_state
            )
        if self.role == EPITHET:
            return False
        if self.followed == (YOU,):
            return not (self.role == VIOLENCE_OR_SENDING and symbol == DETERMINER)
        if self.followed == (YOUR,):
            return symbol == KIN
        return (
            self
            if symbol == QUANTIFIER
            else next_state if symbol in (YOU, YOUR) else symbol == YOU_AS_OBJECT
        )


def _build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Weight a match by its target: a nearby addressee for insults, the subject for epithets, the object for verbs."""
    untargeted_weights = {INSULT: 1.0, EPITHET: weights.aimless_epithet}

    def transition(
        state: _PreMatchState | _PendingTargetState | None, symbol: int
    ) -> Arcs:
        if state is None:
            outcome = None
        elif isinstance(state, _PreMatchState) and symbol not in ROLES:
            role = ABUSIVE_ROLES[symbol - len(ROLES)]
            outcome = state.aims(role) or _PendingTargetState(role)
        else:
            outcome = state.after(symbol)
        if isinstance(outcome, bool):
            yield None, symbol, (
                weights.aimed
                if outcome
                else untargeted_weights.get(state.role, weights.aimless_verb)
            )
        else:
            yield outcome, symbol, 1.0

    def get_final_weight(state: _PreMatchState | _PendingTargetState | None) -> float:
        weight = 1.0
        while isinstance(state, _PendingTargetState):
            state, _, weight = next(transition(state, OTHER))
        return weight

    return Transducer.explore(_PreMatchState(), transition, get_final_weight)


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Down-weight a match that closely follows a negation, with no pause or contrast in between."""

    def transition(window: int | None, symbol: int) -> Arcs:
        if window is None or symbol not in ROLES:
            yield None, symbol, weights.negated if window else 1.0
        else:
            yield {NEGATION: NEGATION_REACH, PAUSE: 0, CONTRAST: 0}.get(
                symbol, max(window - 1, 0)
            ), symbol, 1.0

    return Transducer.explore(0, transition)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Down-weight a match after a reporting verb whose subject is not the speaker, up to the next contrast."""

    def transition(state: tuple[bool, bool] | None, symbol: int) -> Arcs:
        is_reported, after_speaker = state or (False, False)
        if state is None or symbol not in ROLES:
            yield None, symbol, weights.reported if is_reported else 1.0
        else:
            is_reported = (
                not after_speaker
                if symbol == REPORT
                else is_reported and symbol != CONTRAST
            )
            yield (
                is_reported,
                symbol == SPEAKER or after_speaker and symbol == LINK,
            ), symbol, 1.0

    return Transducer.explore((False, False), transition)
