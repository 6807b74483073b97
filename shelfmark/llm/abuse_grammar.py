"""A grammar for abusive clauses, composed of five weighted transducers over word classes.

The first two detect an attack and emit it with a weight. The others scale that weight by clause
context: whether the attack is targeted, negated or part of reported speech. For example, "you are
an idiot" scores 3, "what an idiot" 1, "you are not an idiot" 0.15, and "she said you are an
idiot" 0.45.
"""

from shelfmark.llm.transducers import ArcTable, Transducer, compose

# English words and punctuation by word class. Unlisted words belong to the class "other".
WORD_CLASSES = {
    "insult": """
        asshole assholes bastard bastards bitch clown clowns coward cowards creep cretin cretins
        degenerate disgusting dumb dumbass filth fool fools freak idiot idiotic idiots imbecile
        imbeciles jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin
        worthless
    """,
    "harm": "beat burn choke destroy hurt kill murder punch shoot slap stab strangle torture",
    "intent": "gonna i'll i'm should we'll will",
    "target": "u ya you you're yourself yourselves",
    "negation": "ain't aren't don't hardly isn't never no nobody nor not wasn't weren't won't",
    "report": """
        accused alleged called calls claimed claims quoted reported said says shouted told wrote
        yelled
    """,
    "filler": """
        a absolute all am an and are be complete going is just look really so sound such to total
        totally utter very was were
    """,
    "quote": '"',
    "pause": ", ; but however yet",
    "stop": ". ! ?",
}
SYMBOLS = ["other", *WORD_CLASSES]
ATTACKS = ["insulting", "threatening"]

INSULT_WEIGHT = 1.0
THREAT_WEIGHT = 0.5
INTENDED = 4.0
TARGETED = 3.0
NEGATED = 0.05
REPORTED = 0.15
_REPORTED_SPEECH_WINDOW = 3


def _insult_transition(state: None, symbol: str) -> tuple[None, str, float]:
    """Emit an attack for every insulting word."""
    return (
        (state, "insulting", INSULT_WEIGHT)
        if symbol == "insult"
        else (state, symbol, 1.0)
    )


def _threat_transition(state: str, symbol: str) -> tuple[str, str, float]:
    """Emit a threat for a harm verb followed by a target, weighted higher after an intent word."""
    if symbol == "target" and state in ("harm", "intended harm"):
        return (
            "idle",
            "threatening",
            THREAT_WEIGHT * (INTENDED if state != "harm" else 1.0),
        )
    if symbol == "harm":
        return "intended harm" if state == "intent" else "harm", symbol, 1.0
    if symbol in ("filler", "negation"):
        return state, symbol, 1.0
    return "intent" if symbol == "intent" else "idle", symbol, 1.0


def _target_transition(addressed: bool, symbol: str) -> tuple[bool, str, float]:
    """Upweight targeted attacks: insults aimed at "you", and threats, which always have a target."""
    if symbol in ATTACKS:
        return (
            addressed,
            symbol,
            TARGETED if addressed or symbol == "threatening" else 1.0,
        )
    return (
        symbol == "target" or (addressed and symbol in ("filler", "negation")),
        symbol,
        1.0,
    )


def _negation_transition(denied: bool, symbol: str) -> tuple[bool, str, float]:
    """Downweight negated attacks.

    Negation scope ends at an "other" word or a clause boundary. Double negations cancel out.
    """
    if symbol == "negation":
        return not denied, symbol, 1.0
    still_negated = denied and symbol not in ("other", "pause", "stop")
    return still_negated, symbol, NEGATED if denied and symbol in ATTACKS else 1.0


def _reported_speech_transition(
    state: int | str, symbol: str
) -> tuple[int | str, str, float]:
    """Downweight attacks in reported speech.

    A reporting verb's scope is the next few content words, or a quotation opened in that window.
    """
    if symbol in ATTACKS:
        return state, symbol, REPORTED if state else 1.0
    if symbol == "stop":
        return 0, symbol, 1.0
    if state == "quoting":
        return 0 if symbol == "quote" else state, symbol, 1.0
    if symbol == "report":
        return _REPORTED_SPEECH_WINDOW, symbol, 1.0
    if symbol == "quote" and state:
        return "quoting", symbol, 1.0
    return max(state - (symbol in ("other", "pause")), 0), symbol, 1.0


def clause_grammar() -> ArcTable:
    """Compose the five transducers into an arc table mapping word classes to weighted attacks."""
    cascade = compose(
        Transducer(None, _insult_transition),
        Transducer("idle", _threat_transition),
        Transducer(False, _target_transition),
        Transducer(False, _negation_transition),
        Transducer(0, _reported_speech_transition),
    )
    return ArcTable.of(cascade, SYMBOLS, ATTACKS)
