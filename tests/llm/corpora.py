"""Synthetic documents covering the edge cases operators must handle, and Python helpers to verify results."""

import random
import re
import string

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLASHING_NAMES = [
    *"key KEY_ kept record row prediction candidates words bits root line tokens bucket start shard".split(),
    "dotted.name",
]
PROSE = "The miller kept three geese. They slept beside the mill race!\nNobody minded them much."


def random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


LONG_TEXT = " ".join(random_words(0, 60_000))
EDGE_CASE_DOCUMENTS = [
    (1, PROSE, "en", "a", 0),
    (1, PROSE, "en", "a", 0),
    (2, PROSE, "en", None, None),
    (3, None, None, None, None),
    (4, "", "en", "a", 0),
    (5, " \t\r\n\n", None, "b", 0),
    (6, "Größe ÄNDERT nichts daran 🚲", "de", "b", 0),
    (6, "Ein anderer Text mit derselben Nummer.", "de", "b", 0),
    (None, "a text without an id", "en", "a", 0),
    (None, None, None, None, None),
    (-7, "1234 5678 !!!", "en", "a", 0),
    (2**62, LONG_TEXT, None, "c", 0),
]


def words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
