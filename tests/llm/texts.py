"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, first_id: int = 0):
    """Rows of (doc_id, text) as a documents table; a text may be null."""
    rows = [
        t if isinstance(t, tuple) else (i, t, "en", f"src{i % 3}", None if t is None else len(t))
        for i, t in enumerate(texts, start=first_id)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [None, "", " \n ", "one", "One two three", "x" * 5000, words(1, 30000), "é ü ß", "a\x00b c"]

# Special tokens of the tokenizers, alone and beside other characters.
SPECIAL = [
    "<|endoftext|>", "a<|endoftext|>b", "one <|endoftext|> two", "x. <|endoftext|><|startoftext|>  y\n<|endoftext|>\n",
    "<|EndOfText|> <|endoftext |> <<|endoftext|>>", " \t<|startoftext|> (<|endoftext|>)",
]
