"""Synthetic texts and DataFrame helpers for the LLM corpus tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "It's what they'll say!'s 'll'llama\n\nnext   \n  line ",
    "ÀÉÎ İstanbul ΟΔΟΣ é ́x 日本語のテキスト 😀😀 a b c\u0085d\x1ce\x00f",
    "<|endoftext|> #*$%&|<> 12345 3.14",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def random_text(seed: int, fragments: list[str], count: int) -> str:
    return "".join(random.Random(seed).choices(fragments, k=count))


def create_documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at zero."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_extra_columns(df, *names):
    """Append the named columns, each set to the string literal ``extra``."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_sorted(df, key="doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])
