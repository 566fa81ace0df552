"""Classifier features for a candidate span: its format, adjacent characters and preceding words."""

import re

from shelfcast.llm.pii.candidates import Span, passes_luhn

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 5

# Cue words for each PII kind, in English, German, French and Spanish.
CUES = (
    "email mail contact write reach kontakt courriel écrivez correo escribe".split(),
    "ip ipv host server client address gateway login from adresse serveur servidor".split(),
    "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta".split(),
    "phone tel telephone call mobile cell fax telefon handy téléphone tél teléfono móvil".split(),
)

# Cue words indicating that the following number or name is not PII.
NEGATIVE_CUES = (
    "order invoice ticket isbn serial sku tracking ref reference id version build release section "
    "chapter total price score population year page bestellung rechnung commande facture pedido "
    "factura visit website online"
).split()

TOP_LEVEL_DOMAINS = (
    "com org net edu gov info io co uk de fr es it nl ch at eu us ca".split()
)

_DATE = re.compile(
    r"(19|20)\d\d([./-])[01]?\d\2[0-3]?\d|[0-3]?\d([./-])[0-3]?\d\3(19|20)\d\d"
)
_YEAR = re.compile(r"(1[89]|20)\d\d")
_WORD = re.compile(r"[^\W\d_]+")

# Classifies the text next to a span, read outwards: space-separated digits, attached digits or a letter.
_ADJACENT_TEXT = re.compile(r"( [()]?\d)|([-./:,]?[()]?\d)|([-_./:#]?\w)|")


def _cue_distance(words: list[str], cues: list[str]) -> int:
    return next((n for n, word in enumerate(words) if word in cues), CONTEXT_WORDS)


def extract_span_features(text: str, span: Span) -> list[int]:
    """Return the span's feature vector as integers clipped to [0, 255]."""
    value = text[span.start : span.end].lower()
    left_context = text[max(0, span.start - CONTEXT_CHARACTERS) : span.start].lower()
    digit_groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(digit_groups)
    group_lengths = [len(group) for group in digit_groups]
    words = _WORD.findall(left_context)[: -CONTEXT_WORDS - 1 : -1]
    cue_distance = _cue_distance(words, CUES[span.kind])
    negative_cue_distance = _cue_distance(words, NEGATIVE_CUES)
    left_boundary_type = _ADJACENT_TEXT.match(left_context[:-4:-1]).lastindex or 0
    right_boundary_type = _ADJACENT_TEXT.match(text, span.end).lastindex or 0
    features = [
        span.kind,
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        len(digit_groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(
            value.count(symbol)
            for symbol in (" ", "-", ".", "/", ":", "::", "+", "(", "[", "@", "dot")
        ),
        passes_luhn(digits),
        all(len(group) <= 3 and int(group or 0) <= 255 for group in digit_groups),
        all(map(_YEAR.fullmatch, digit_groups)),
        bool(_DATE.search(value)),
        (_WORD.findall(value) or [""])[-1] in TOP_LEVEL_DOMAINS,
        left_boundary_type,
        right_boundary_type,
        max(left_boundary_type, right_boundary_type),
        cue_distance,
        negative_cue_distance,
        CONTEXT_WORDS + negative_cue_distance - cue_distance,
    ]
    return [min(feature, 255) for feature in features]
