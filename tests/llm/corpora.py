"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at nd ing".split(),
    "de": "sch ung ein ich ge ber keit ä ü tz".split(),
    "es": "ción os ñ ado que ll rr mente ía ue".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate words from random syllables, so that repeated n-grams are very unlikely."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in padded_rows], SCHEMA
    )


def edge_case_rows() -> list[tuple]:
    """Cover nulls in every column, empty, blank and very long texts, and duplicate IDs and rows."""
    base_text = generate_text("plain", 120)
    return [
        (1, base_text, "en", "web"),
        (1, base_text, "en", "web"),
        (1, generate_text("same id", 70), "en", "books"),
        (2, base_text, None, None),
        (3, None, "de", "web"),
        (4, "", "de", "web"),
        (5, " \t\r\n\x0b\x0c ", None, "web"),
        (6, "one", "en", ""),
        (7, "Two WORDS", "en", "books"),
        (8, "É é   \x00 \x1c 日本語 😀 ▁x á \x85 <s> #*$%&|<>", "es", "Éditions"),
        (9, "echo " * 400, "en", "web"),
        (
            10,
            "a line\n\n \na line\r\na line\n \n" + generate_text(10, 60, "de"),
            "de",
            None,
        ),
        (-11, generate_text("long", 200_000, "es") + " " + base_text, "es", "books"),
        (2**40, "12 345 ... 6", "en", "web"),
        (None, base_text, "en", "web"),
        (None, generate_text("no id", 80), "en", "web"),
        (None, None, None, None),
    ]
