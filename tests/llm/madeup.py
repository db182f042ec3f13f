"""Texts that the tests make up."""

import random


def prose(seed: int, words: int = 60) -> str:
    """Made-up words, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9))) for _ in range(words))
