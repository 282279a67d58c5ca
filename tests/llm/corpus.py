"""Small documents made up for the tests: chance overlaps, copies, ties and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"

ODD_TEXTS = [None, "", " ", "\n\n\n", "a", "12 34 !!", "ß Ä é 漢字 🙂🙂 x", "word " * 5000, "\t a \r\n b \x0b c \x0c"]


def documents(seed=0, n=60, words=("a", "b", "c", "the", "Of", "é"), longest=40):
    """Rows of SCHEMA: random texts over few words, so that passages repeat, some exact copies, and the odd texts."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(rng.randint(0, longest)))
        if rows and rng.random() < 0.2:
            text = rng.choice(rows)[1]
        rows.append((i, text, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]), len(text), "x"))
    rows += [(n + i, t, "en", "s1", None, None) for i, t in enumerate(ODD_TEXTS)]
    return rows


def with_repeats(rows):
    """The rows with one row twice, one id under two texts, and a row without an id."""
    return [*rows, rows[0], (rows[1][0], "another text under the same id", *rows[1][2:]), (None, "no id here", *rows[1][2:])]
