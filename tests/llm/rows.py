"""Documents that the tests make up, with odd ones among them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(seed: int, words: int = 60) -> str:
    random.seed(seed)
    return " ".join("".join(random.choice("abcdeghilmnoprstuéß") for _ in range(random.randint(2, 8))) for _ in range(words))


def documents(spark, texts, ids=None):
    """A documents table with further columns, some named like results."""
    rows = [(ids[i] if ids else i, text, "x", True, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean, n_chars long")
