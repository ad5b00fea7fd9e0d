"""A weighted finite-state grammar for detecting abusive clauses.

A clause is represented as a sequence of word classes. Two transducers recognise insults and threats and rewrite them
as matches; three more reweight matches that are targeted, negated, or in reported speech. Weights multiply along a
path, and arcs reference them by name so that the composed transducer can be fitted to labelled documents.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

SYMBOLS = range(14)
(
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    SELF,
    NEGATION,
    CONTRAST,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    NEWLINE,
    MATCH,
) = SYMBOLS

# Words of each class in English, German, French and Spanish. Tokenization splits on apostrophes, which yields
# "ll" from "I'll" and "t" from "don't".
VOCABULARY = {
    INSULT: """asshole bastard bitch clown coward cretin disgusting dumb fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid trash ugly vermin worthless
        abschaum arschloch depp dummkopf trottel versager  abruti connard crétin imbécile ordure salaud
        cabrón estúpido gilipollas idiota imbécil pendejo""",
    VIOLENCE: """beat destroy hurt kill murder punch shoot stab strangle  erschieße erwürge schlage töte
        buter étrangler frapper tuer  apuñalar golpear matar mataré""",
    INTENT: "going gonna ll shall will  werde werden  allons vais  vamos voy",
    TARGET: """he her him she them they u you your yourself  dich dir du euch ihr  toi tu vous
        eres ti tú usted ustedes vosotros""",
    SELF: "i we  ich wir  je nous  nosotros yo",
    NEGATION: "hardly never no nobody nor not t  kein keine nicht nie niemals  jamais pas  jamás ni nunca",
    CONTRAST: "but however  aber sondern  mais  pero sino",
    REPORT: """called claimed quoted reported said says told wrote  behauptete nannte sagte schrieb
        déclaré disait écrit traité  dijo escribió llamó""",
}
MARKS = {QUOTE: '"“”„«»', PAUSE: ",:", STOP: ".!?;", NEWLINE: "\n"}

# Prior value of each weight before training. `background` is the baseline weight of every text.
PRIOR_WEIGHTS = {
    "background": 0.01,
    "insult": 0.3,
    "piled": 2.0,
    "threat": 0.3,
    "intended": 8.0,
    "aimed": 5.0,
    "negated": 0.1,
    "reported": 0.1,
}


class Arc(NamedTuple):
    state: Hashable
    output: int
    weights: tuple[str, ...] = ()


class Transducer:
    """A deterministic transducer with transition table `arcs[state][symbol]` and initial state 0."""

    def __init__(self, start: Hashable, transition: Callable[[Hashable, int], Arc]):
        """Build the transition table, assigning an id to each state reachable from `start`."""
        states = [start]
        state_ids = {start: 0}
        self.arcs = []
        for state in states:
            row = [transition(state, symbol) for symbol in SYMBOLS]
            for arc in row:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            self.arcs.append([arc._replace(state=state_ids[arc.state]) for arc in row])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into `other` and combines their weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_arc = self.arcs[states[0]][symbol]
            second_arc = other.arcs[states[1]][first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weights + second_arc.weights,
            )

        return Transducer((0, 0), transition)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, tuple[str, ...]]]:
        """Yield the position and weight names of each match."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, output, weights = self.arcs[state][symbol]
            if output == MATCH:
                yield position, weights


def build_grammar() -> Transducer:
    transducers = [
        Transducer(False, _insult_transition),
        Transducer((0, 0, False), _threat_transition),
        _build_scope_transducer(TARGET, 4, "aimed", spans_pauses=True),
        _build_scope_transducer(NEGATION, 4, "negated", spans_pauses=False),
        Transducer((False, False, False), _reported_speech_transition),
    ]
    return reduce(Transducer.compose, transducers)


def _insult_transition(after_insult: bool, symbol: int) -> Arc:
    """Match an insult, with extra weight if it directly follows another."""
    if symbol == INSULT:
        return Arc(True, MATCH, ("insult", "piled") if after_insult else ("insult",))
    return Arc(False, symbol)


def _threat_transition(state: tuple[int, int, bool], symbol: int) -> Arc:
    """Match a violent verb with a target in the next two words, before any pause. A recent intent word adds weight."""
    intent_remaining, target_remaining, has_intent = state
    if symbol == PAUSE:
        return Arc((intent_remaining, 0, False), symbol)
    if symbol == TARGET and target_remaining:
        return Arc(
            (0, 0, False), MATCH, ("threat", "intended") if has_intent else ("threat",)
        )
    if symbol == VIOLENCE:
        return Arc((0, 2, intent_remaining > 0), symbol)
    if symbol == INTENT:
        return Arc((3, 0, False), symbol)
    return Arc(
        (
            max(0, intent_remaining - 1),
            max(0, target_remaining - 1),
            has_intent and target_remaining > 1,
        ),
        symbol,
    )


def _build_scope_transducer(
    trigger: int, window_size: int, weight_name: str, spans_pauses: bool
) -> Transducer:
    """Build a transducer that reweights matches within `window_size` words after `trigger`, up to a contrast word.

    Unless `spans_pauses` is set, a pause also ends the scope, except directly after a match, where a list may continue.
    """

    def transition(state: tuple[int, bool], symbol: int) -> Arc:
        remaining, in_list = state
        if symbol == PAUSE:
            return Arc((remaining if spans_pauses or in_list else 0, False), symbol)
        next_remaining = (
            window_size
            if symbol == trigger
            else 0 if symbol == CONTRAST else max(0, remaining - 1)
        )
        return Arc(
            (next_remaining, symbol == MATCH),
            symbol,
            (weight_name,) if remaining and symbol == MATCH else (),
        )

    return Transducer((0, False), transition)


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Reweight matches inside quotation marks, or after a reporting verb up to the next contrast word.

    First-person forms such as "I said" introduce the author's own words and do not count as reported speech.
    """
    in_report, in_quote, after_self = state
    starts_report = symbol == REPORT and not after_self
    next_state = (
        starts_report or in_report and symbol != CONTRAST,
        in_quote != (symbol == QUOTE),
        symbol == SELF,
    )
    return Arc(
        next_state,
        symbol,
        ("reported",) if (in_report or in_quote) and symbol == MATCH else (),
    )
