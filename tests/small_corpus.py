"""A synthetic two-language corpus for end-to-end and per-stage pipeline tests."""

from pathlib import Path

from pairstats.plans.settings import CountSettings
from tests.odd_data import generate_random_rows
from tests.support import write_lines

STOPWORDS = {"en": "tea", "he": "null"}
ROWS = generate_random_rows(1, 400)
FILTERED_ROWS = [row for row in ROWS if STOPWORDS[row[0]] not in row[1:3]]


def build_record_lines(lang: str) -> list[str]:
    """Build the raw record lines for one language, ending with a malformed record."""
    lines = [
        f"{w1} {w2}\t{year}\t{n}\t1\t1"
        for row_lang, w1, w2, year, n in ROWS
        if row_lang == lang
    ]
    return [*lines, "not a record"]


def write_corpus(output_dir: Path) -> CountSettings:
    """Write the records and stopword lists as text files and return their ``CountSettings``."""
    input_paths = {
        lang: write_lines(output_dir / f"{lang}.txt", build_record_lines(lang))
        for lang in STOPWORDS
    }
    stopword_paths = {
        lang: write_lines(
            output_dir / f"{lang}-stopwords.txt", ["# ,", "", f"  {word}\t", word]
        )
        for lang, word in STOPWORDS.items()
    }
    return CountSettings(input_paths, stopword_paths, file_format="text")


def fail(*args: object) -> None:
    """Raise an error in place of a pipeline step to simulate a job failure."""
    raise RuntimeError("stopped by the test")
