"""Grammar for scoring abusive clauses, composed from five weighted finite-state transducers.

The input symbols are word classes, not words. Negation and reported speech run first and rewrite hostile words in
their scope as neutral ones. The threat and insult transducers score the remaining matches and tag them as abuse, and
the target transducer adds weight when the abuse is directed at someone.
"""

from functools import reduce

from starloft.llm.transducers import Transducer

SYMBOLS = range(12)
(
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    LINE_END,
    ABUSE,
) = SYMBOLS

# Lexicon for each word class in English, German, French and Spanish. Tokens split on apostrophes, so "isn't" matches
# "isn" and "I'll" matches "ll". Additional insults are learned from labelled texts.
WORD_CLASSES = {
    INSULT: "idiot idiots moron morons imbecile stupid loser losers scumbag bastard asshole jerk dumbass "
    "dummkopf trottel arschloch abschaum crétin connard imbécile abruti idiota imbécil estúpido gilipollas",
    VIOLENCE: "kill murder hurt stab shoot strangle torture töten umbringen erschießen tuer frapper matar golpear",
    INTENT: "will ll shall gonna going should must werde werden sollte vais allons faut voy vamos",
    TARGET: "you your yourself du dich dir dein euch tu toi te vous tú usted eres",
    NEGATION: "not no never nobody isn aren wasn weren don doesn didn won wouldn shouldn "
    "nicht kein keine nie niemals pas jamais nunca nadie",
    REPORT: "said says wrote writes called calls claimed reported shouted sagte schrieb nannte dit écrit dijo llamó",
    QUOTE: '"',
    PAUSE: ", :",
    STOP: ". ! ? ;",
    LINE_END: "\n",
}

INSULT_WEIGHT = 1.0
THREAT_WEIGHT = 1.0
TARGET_WEIGHT = 1.5
MENTION_WEIGHT = 0.05

# Scope of a negation, intent or target, in words.
_SCOPE_LENGTH = 3
_OWN_WORDS, _REPORTED, _QUOTED = range(3)

_Transition = tuple[int, int, float]


def _negation_transition(reach: int, symbol: int) -> _Transition:
    """Neutralize hostile words within the scope of a negation, e.g. "you are not an idiot"."""
    if symbol == NEGATION:
        return _SCOPE_LENGTH, WORD, 0.0
    if reach and symbol in (INSULT, VIOLENCE, INTENT):
        return reach, WORD, 0.0
    return 0 if symbol in (PAUSE, STOP) else max(reach - 1, 0), symbol, 0.0


def _reported_speech_transition(voice: int, symbol: int) -> _Transition:
    """Downweight hostile words in reported or quoted speech, e.g. "she called him an idiot".

    Reported speech extends to the end of the clause, and a quotation to its closing quote.
    """
    if symbol == QUOTE:
        return _OWN_WORDS if voice == _QUOTED else _QUOTED, WORD, 0.0
    if voice != _QUOTED and symbol in (REPORT, STOP):
        return _REPORTED if symbol == REPORT else _OWN_WORDS, symbol, 0.0
    if voice != _OWN_WORDS and symbol in (INSULT, VIOLENCE):
        return voice, WORD, MENTION_WEIGHT
    return voice, symbol, 0.0


def _threat_transition(reach: int, symbol: int) -> _Transition:
    """Tag a violence word that follows an intent word as abuse, e.g. "I will hurt you".

    Without a preceding intent word, as in "weeds kill roses", it doesn't count as a threat.
    """
    if symbol == INTENT:
        return _SCOPE_LENGTH, WORD, 0.0
    if reach and symbol == VIOLENCE:
        return 0, ABUSE, THREAT_WEIGHT
    return 0 if symbol == STOP else max(reach - 1, 0), symbol, 0.0


def _insult_transition(state: int, symbol: int) -> _Transition:
    return (state, ABUSE, INSULT_WEIGHT) if symbol == INSULT else (state, symbol, 0.0)


def _target_transition(reach: int, symbol: int) -> _Transition:
    """Add weight when abuse occurs near a target, e.g. "you are an idiot".

    The state is positive after a target and negative after abuse with no target yet, and steps towards zero.
    """
    if symbol == TARGET:
        return _SCOPE_LENGTH, symbol, TARGET_WEIGHT if reach < 0 else 0.0
    if symbol == ABUSE:
        return (
            (reach, symbol, TARGET_WEIGHT)
            if reach > 0
            else (-_SCOPE_LENGTH, symbol, 0.0)
        )
    return 0 if symbol == STOP else reach - (reach > 0) + (reach < 0), symbol, 0.0


def build_cascade() -> list[Transducer]:
    """Build the five transducers in order, each consuming the previous one's output."""
    return [
        Transducer.of(rule, len(SYMBOLS))
        for rule in (
            _negation_transition,
            _reported_speech_transition,
            _threat_transition,
            _insult_transition,
            _target_transition,
        )
    ]


def abuse_grammar() -> Transducer:
    """Compose the cascade into a single transducer, to be applied one line at a time."""
    return reduce(Transducer.then, build_cascade())
