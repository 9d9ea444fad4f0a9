"""Synthetic text generation for tests."""

import random
import re

SYLLABLES = "ba re mi to lu ka ne so vi da pe go".split()
STOP_WORDS = "the of and to a in is that".split()


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_prose(seed, n_words):
    """Generate `n_words` random words, grouped into sentences of up to ten words."""
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
