"""Invented prose for tests."""

import random

WORDS = "the of and river stone window garden letter morning silver quiet harbor lantern meadow thunder velvet copper orchid".split()


def prose(seed: int, words: int) -> str:
    """Invented text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(words))
