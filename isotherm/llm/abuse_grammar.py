"""A weighted finite-state grammar for detecting abusive clauses.

Each clause is mapped to a sequence of word classes. Five small transducers are composed into one: two tag insults
and threats, one weights them by whether they target a person, and two discount negation and reported speech. Every
accepting path contains exactly one attack, so a clause's total weight sums the context-adjusted scores of its attacks.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick

from isotherm.llm.transducers import (
    Arc,
    WeightedSymbols,
    Transducer,
    build_transducer,
    compose,
    total_weight,
)

ALPHABET = "other slur harm booster intent person negator reporter quote pause insult threat".split()
(
    OTHER,
    SLUR,
    HARM,
    BOOSTER,
    INTENT,
    PERSON,
    NEGATOR,
    REPORTER,
    QUOTE,
    PAUSE,
    INSULT,
    THREAT,
) = ALPHABET
ATTACK_SYMBOLS = (INSULT, THREAT)

# The closed word classes, in English, German, French and Spanish.
WORDS_BY_CLASS = {
    HARM: "kill murder hurt stab shoot strangle punch beat töten umbringen erschießen tuer frapper matar golpear",
    BOOSTER: "such total complete utter absolute damn bloody verdammter espèce sale maldito pedazo",
    INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    PERSON: "you your you're yourself he's she's they're him her them du dich dir ihr euch tu toi te vous eres usted",
    NEGATOR: "not no never nobody isn't aren't wasn't don't won't wouldn't nicht kein keine nie pas jamais nunca",
    REPORTER: "said says told wrote called calling quoted claimed sagte nannte schrieb dit traité dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber sondern mais pero",
}
CLASS_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_CLASS.items() for word in words.split()
}

THREAT_EVIDENCE = 3.0
BOOSTED = 1.5
TARGETED = 2.0
AIMLESS_THREAT = 0.05
NEGATED = 0.1
REPORTED = 0.2
# Number of following tokens in the scope of an intent marker or negation.
SCOPE_TOKENS = 3

STEM_LENGTHS = range(4, 9)
TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'(?:ll|re|s|t)\b)?|["“”„«»,:]""")
CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+|\n")
QUOTE_PATTERN = re.compile('["“”„«»]')


def _insult_arcs(boosted: bool, symbol: str) -> Iterable[Arc]:
    if symbol == SLUR:
        yield INSULT, BOOSTED if boosted else 1.0, False
    else:
        yield symbol, 1.0, boosted and symbol != PAUSE or symbol == BOOSTER


def _threat_arcs(scope: int, symbol: str) -> Iterable[Arc]:
    """Tag a violent verb as a threat only within the scope of an intent marker."""
    if symbol != HARM:
        yield symbol, 1.0, SCOPE_TOKENS if symbol == INTENT else max(scope - 1, 0)
    elif scope:
        yield THREAT, 1.0, 0


def _target_arcs(state: tuple[str | None, bool], symbol: str) -> Iterable[Arc]:
    """Allow one attack per path and track whether the clause addresses or refers to a person."""
    attack, targeted = state
    if symbol not in ATTACK_SYMBOLS:
        yield symbol, 1.0, (attack, targeted or symbol == PERSON)
    elif attack is None:
        yield symbol, 1.0, (symbol, targeted)


def _target_weight(state: tuple[str | None, bool]) -> float:
    attack, targeted = state
    return (
        TARGETED
        if attack and targeted
        else {INSULT: 1.0, THREAT: AIMLESS_THREAT, None: 0.0}[attack]
    )


def _negation_arcs(scope: int, symbol: str) -> Iterable[Arc]:
    next_scope = {NEGATOR: SCOPE_TOKENS, PAUSE: 0}.get(symbol, max(scope - 1, 0))
    yield symbol, NEGATED if scope and symbol in ATTACK_SYMBOLS else 1.0, next_scope


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterable[Arc]:
    reported, quoted = state
    weight = REPORTED if (reported or quoted) and symbol in ATTACK_SYMBOLS else 1.0
    yield symbol, weight, (reported or symbol == REPORTER, quoted != (symbol == QUOTE))


def build_abuse_transducer() -> Transducer:
    stages = [
        build_transducer(ALPHABET, False, _insult_arcs),
        build_transducer(ALPHABET, 0, _threat_arcs),
        build_transducer(ALPHABET, (None, False), _target_arcs, _target_weight),
        build_transducer(ALPHABET, 0, _negation_arcs),
        build_transducer(ALPHABET, (False, False), _reported_speech_arcs),
    ]
    return reduce(compose, stages)


class ClauseScorer:
    """Scores clauses for abuse. ``slur_weights`` maps words, and stems ending in ``*``, to their weights."""

    def __init__(self, slur_weights: Mapping[str, float]) -> None:
        self._slurs = slur_weights
        self._grammar = build_abuse_transducer()
        # Single-pass prefilter: the grammar can only accept clauses that contain a slur or a violent verb.
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*slur_weights, *WORDS_BY_CLASS[HARM].split()):
            self._triggers.add_word(term.rstrip("*"))
        self._triggers.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, float]]:
        """Return ``(start, end, score)`` for every clause that the grammar accepts."""
        # The dotted capital I is the only letter that gets longer when lowercased, which would shift the offsets.
        text = text.replace("İ", "i").replace("’", "'").lower()
        scored_spans = []
        for clause, quoted in self._suspect_clauses(text):
            tokens = TOKEN_PATTERN.findall('"' + clause[0] if quoted else clause[0])
            if score := total_weight(self._grammar, map(self._readings, tokens)):
                scored_spans.append((*clause.span(), score))
        return scored_spans

    def _suspect_clauses(self, text: str) -> Iterator[tuple[re.Match, bool]]:
        """Yield each clause in which a word starts with a trigger, and whether it begins inside a quotation."""
        match_ends = [
            end
            for end, size in self._triggers.iter(text)
            if end < size or not text[end - size].isalnum()
        ]
        match_ends.reverse()
        quoted = False
        for clause in CLAUSE_PATTERN.finditer(text):
            if not match_ends:
                return
            if match_ends[-1] < clause.end():
                yield clause, quoted
            while match_ends and match_ends[-1] < clause.end():
                match_ends.pop()
            quoted = clause[0] != "\n" and quoted != (
                len(QUOTE_PATTERN.findall(clause[0])) % 2 == 1
            )

    def _readings(self, word: str) -> WeightedSymbols:
        symbol = CLASS_BY_WORD.get(word, OTHER)
        weighted_symbols = (
            [(OTHER, 1.0), (HARM, THREAT_EVIDENCE)]
            if symbol == HARM
            else [(symbol, 1.0)]
        )
        base_word = word.partition("'")[0]
        for term in (
            base_word,
            *(base_word[:length] + "*" for length in reversed(STEM_LENGTHS)),
        ):
            if term in self._slurs:
                return [*weighted_symbols, (SLUR, self._slurs[term])]
        return weighted_symbols
