"""Small synthetic corpora for tests."""

import random
import re
import string
from collections import Counter

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = """
    row key unit group size rows words copies copy count rank score shard slot position pool spans start first cut
    language kept n_words n_removed n_shingles component_id digest left row_id held_out payload length offset
""".split()

FUNCTION_WORDS = "the of and to in a is that for it as was with be by on".split()
SYLLABLES = "an er th in on ble tion re ou st ea sh ly nd es or".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(LOWER_A_TO_Z))


def make_prose(seed: int, n_words: int) -> str:
    """Generate random sentences from function words and pseudowords."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(n_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.35 else pseudoword
        punctuation = rng.choices(["", ",", "."], [85, 7, 8])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["one", "two", f"edit{seed}"])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï çödé 😀 日本語 x \x00 \x1c\x85 É é <|endoftext|> it's ΑΣ #1 <a|b>",
    "same line\n\nsame line\n same line\n \n \nsame line\r\n",
    "echo " * 21,
    "tick tock " * 40,
    "x" * 5000,
    make_prose(900, 30_000),
]


def make_document_rows(texts: list[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, an ID with two texts, and nulls in every column."""
    duplicate_row = (-7, make_prose(901, 60), "en", "s0", 1)
    return [
        *make_document_rows(EDGE_CASE_TEXTS, 1000),
        duplicate_row,
        duplicate_row,
        (2000, "A " + make_prose(902, 50), "de", "s1", 1),
        (2000, "B " + make_prose(903, 50), "de", "s1", 1),
        (2001, make_prose(904, 50), None, None, None),
        (None, make_prose(904, 50), "en", "s2", 1),
        (None, None, None, None, None),
    ]


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(df):
    extra_columns = [
        name for name in [*CLASHING_NAMES, "a.b"] if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def texts_by_id(rows: list[tuple]) -> dict[int, str | None]:
    """Return the lexicographically greatest text for each non-null document ID."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], row[1] or ""),
    )
    return {row[0]: row[1] for row in sorted_rows}


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
