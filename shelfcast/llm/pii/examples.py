"""Synthetic training examples with PII and hard negatives, for use when no labelled data exists.

All names, addresses and numbers are randomly generated.
"""

import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

from shelfcast.llm.pii.candidates import (
    CARD,
    EMAIL,
    IP,
    KINDS,
    PHONE,
    Span,
    passes_luhn,
)
from shelfcast.llm.pii.features import NEGATIVE_CUES, CUES, TOP_LEVEL_DOMAINS


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


# Pipe-delimited templates, where # is a digit, N a digit 2-9, B an integer 0-255, S an integer
# 0-12, Y a year, H a hexadecimal digit, W a word and T a top-level domain.
PLAIN_FORMATS = {
    EMAIL: (
        "W@W.T|W.W##@W#.W.T|W @ W.T|W [at] W [dot] T|W(at)W.T|W dot W at W dot T|W at W dot T|"
        "W.W{at}W{dot}T|Wé@Wü.T"
    ),
    IP: (
        "B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|B dot B dot B dot B|2HHH:HHH::HHHH:H|2HHH:HHH::#|"
        "fe80::HHHH:HHH:HHHH:HHHH|2HHH:HHHH:HHHH:H:HHH:HHHH:HHHH:HHHH"
    ),
    CARD: (
        "################|4### #### #### ####|5###-####-####-####|3### ###### #####|"
        "N###.####.####.####|3##############"
    ),
    PHONE: (
        "+1 (###) ###-####|+N# ## #### ####|+N# ### #######|+N#N########|+N# (0)## #######|"
        "+N# # ## ## ## ##|(N##) N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|"
        "0N ## ## ## ##|0N# #### ####|00N# ### #######"
    ),
}

# These formats count as PII only when preceded by a cue word.
AMBIGUOUS_FORMATS = {
    EMAIL: "W at W.T",
    IP: "S.S.S.S",
    CARD: "#### #### #### ####",
    PHONE: "N#########|N##-####|N## ### ###|0N##/#######|0N## #######|N## ### ####",
}

DECOY_FORMATS = (
    "Y-0N-1#|1#.0N.Y|S/2#/Y|Y-Y|Y - Y|Y Y Y Y|Y-1#-2# 1#:3#:4#|1#:2#:3#|HH:HH:HH:HH:HH:HH|"
    "vS.S.S.B|S.S.S.S.B.B|N###.B.B.B|9##.B.4##.B|978-#-###-#####-#|#############|################|"
    "##################|########|1#########|#####-####|N ### ###|N#.###.###|N.###.###.###|"
    "N####.##|#.########|B.######|B B B B B B|#### ## #### #|S S S S S S S S|B.## B.## B.##|"
    "W-####-######|HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH|"
    "W@S.S.S|W @ B.##|W at S.##|W at W dot W"
)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_random_format(formats: str, rng: Random) -> str:
    template = rng.choice(formats.split("|"))
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "B": lambda: rng.randint(0, 255),
        "S": lambda: rng.randint(0, 12),
        "Y": lambda: rng.randint(1900, 2030),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )


def _random_item(rng: Random) -> tuple[int | None, str, str]:
    """Return a random (kind, cue word, value) tuple. The kind is None for a negative example."""
    kind = rng.randrange(len(KINDS))
    draw = rng.random()
    if draw < 0.4:
        value = _fill_random_format(PLAIN_FORMATS[kind], rng)
        if kind == CARD:
            digits = "".join(filter(str.isdigit, value[:-1]))
            value = value[:-1] + next(
                digit for digit in string.digits if passes_luhn(digits + digit)
            )
        return kind, rng.choice([rng.choice(CUES[kind]), ""]), value
    if draw < 0.5:
        return (
            kind,
            rng.choice(CUES[kind]),
            _fill_random_format(AMBIGUOUS_FORMATS[kind], rng),
        )
    cues = [rng.choice(NEGATIVE_CUES), "", ""]
    if draw < 0.6:
        return None, rng.choice(cues), _fill_random_format(AMBIGUOUS_FORMATS[kind], rng)
    cues.append(rng.choice(CUES[kind]))
    return None, rng.choice(cues), _fill_random_format(DECOY_FORMATS, rng)


def generate_synthetic_examples(seed: int = 0) -> Iterator[Example]:
    """Yield an infinite stream of short annotated texts, some with directly adjacent values."""
    rng = Random(seed)
    while True:
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind, cue, value = _random_item(rng)
            text += "".join(
                f"{_random_word(rng)} " for _ in range(rng.choice([0, 1, 3, 6]))
            )
            if cue:
                text += cue + rng.choice([" ", ": ", " is ", " number ", " us on "])
            if kind is not None:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n", "! "])
        yield Example(text, spans)
