"""Tests for counting repeated toxic words. The insult is a made-up word."""

import numpy as np
import pyarrow as pa

from shelfcast.llm.lexicon import Words
from shelfcast.llm.toxicity import _find_hit_positions


def test_repeated_toxic_word_counts_again_after_suppression_window():
    texts = ["grumph " * 100, "grumph w1 " * 20, ""]
    scores = np.array(
        [1.0 if word == "grumph" else -1.0 for word in "".join(texts).split()]
    )
    words = Words.of(pa.array(texts))
    assert _find_hit_positions(words, scores).tolist() == [0, 31, 62, 93, 100, 132]
    assert _find_hit_positions(words, -np.abs(scores)).tolist() == []
