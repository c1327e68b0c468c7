"""Synthetic texts and DataFrame builders for tests."""

import random
from functools import cache

import pyarrow as pa

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ ß".split()
SHORT_WORDS = "the of and to a in is it".split()

# Synthetic edge cases: whitespace variants, special tokens, non-Latin scripts and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "It's they're  we'll've 'S ' s don't",
    "a<|endoftext|>b <|endoftext|> <|endoftext",
    "tabs\t\tand\n\n\nbreaks \n x  \n",
    "no\xa0 break\N{IDEOGRAPHIC SPACE} wide\x85 \N{LINE SEPARATOR}\n \x1c \x1f x",
    "café à ß è  12,5%!!\x00 x2y",
    "日本語のテキスト、句読点。 😀😀 🇩🇪",
    "x" * 5000,
    " " * 3000 + "end",
]


@cache
def _build_vocabulary():
    rng = random.Random(0)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(3000)]


def random_words(seed, count):
    rng = random.Random(seed)
    pools = (
        SHORT_WORDS if rng.random() < 0.3 else _build_vocabulary() for _ in range(count)
    )
    return [*map(rng.choice, pools)]


def prose(seed, count=120):
    words = random_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def junk(seed, count=120):
    """Generate low-quality text using one of four corruption patterns, selected by the seed."""
    words = random_words(seed, count)
    return [
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word + "###" for word in words),
        " ".join(word for word in words[: count // 12] for _ in range(12)),
    ][seed % 4]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_labels_df(spark, ids, labels, label_column="label"):
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        label_column: pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_extra_columns(df, *names):
    """Add constant columns with the given names, plus one whose dotted name requires quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def column(df, name, sort_key="doc_id"):
    return df.toArrow().sort_by(sort_key)[name].to_pylist()
