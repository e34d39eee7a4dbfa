"""Run settings, sanitized and validated before any processing starts."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pairstats.functions.text import CONTROL_CHAR_PATTERN
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.stopwords import Stopwords, apply_stopword_overrides
from pairstats.sources.raw_records import Source, read_records, read_stopword_lines

LANGUAGES = ("he", "en")


def clean_setting(name: str, value: Source | None) -> Source:
    """Strip control characters, common in pasted paths, and raise if the setting is empty."""
    if isinstance(value, Mapping):
        cleaned = {
            clean_setting(name, k): clean_setting(name, v) for k, v in value.items()
        }
    else:
        cleaned = re.sub(CONTROL_CHAR_PATTERN, "", value or "")
    if not cleaned:
        raise ValueError(f"the setting {name!r} is missing")
    return cleaned


def select_languages(setting: str) -> tuple[str, ...]:
    """Return the supported languages in a comma-separated list, or all of them if none match."""
    codes = {
        code.strip().lower()
        for code in re.sub(CONTROL_CHAR_PATTERN, "", setting).split(",")
    }
    return tuple(lang for lang in LANGUAGES if lang in codes) or LANGUAGES


def new_run_id() -> str:
    """Generate a run id from the current timestamp."""
    return datetime.now().strftime("%Y%m%d%H%M%S")


@dataclass
class CountSettings:
    """Input settings for the counts stage.

    ``inputs`` and the stopword lists each take a table path, or one path per language.
    ``custom_stopwords`` overrides the standard list for every language it has a line for.
    """

    inputs: Source
    stopwords: Source
    custom_stopwords: Source | None = None
    languages: tuple[str, ...] = LANGUAGES
    file_format: str = "sequence"
    include_key: bool = False

    def __post_init__(self) -> None:
        self.inputs = clean_setting("inputs", self.inputs)
        self.stopwords = clean_setting("stopwords", self.stopwords)
        if self.custom_stopwords is not None:
            self.custom_stopwords = clean_setting(
                "custom_stopwords", self.custom_stopwords
            )
        if not self.languages:
            raise ValueError("the setting 'languages' is missing")
        cleaned = (clean_setting("languages", lang) for lang in self.languages)
        self.languages = tuple(dict.fromkeys(cleaned))

    def read_records(self, spark: SparkSession) -> DataFrame:
        """Read the raw records for the selected languages."""
        return read_records(
            spark, self.inputs, self.languages, self.file_format, self.include_key
        )

    def read_stopwords(self, spark: SparkSession) -> Stopwords:
        """Load the effective stopwords for each selected language. Raise if a file is missing."""
        lines_df = read_stopword_lines(spark, self.stopwords, self.languages)
        overrides = self.custom_stopwords or {}
        override_langs = [
            lang
            for lang in self.languages
            if isinstance(overrides, str) or lang in overrides
        ]
        if override_langs:
            lines_df = apply_stopword_overrides(
                lines_df, read_stopword_lines(spark, overrides, override_langs)
            )
        return Stopwords.from_lines(lines_df)


@dataclass
class RunSettings:
    """Settings for a full run. Restarting with the same ``run_id`` resumes the run."""

    counting: CountSettings
    output_base: str
    run_id: str = field(default_factory=new_run_id)
    k: int = DEFAULT_TOP_K

    def __post_init__(self) -> None:
        self.output_base = clean_setting("output_base", self.output_base)
        self.run_id = clean_setting("run_id", self.run_id)
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    def describe(self, stopwords: Stopwords) -> dict[str, dict[str, object]]:
        """Return the settings that determine each language's results, with stopwords as a digest."""
        counting = self.counting
        inputs = self.counting.inputs
        digests = stopwords.digests()
        return {
            lang: {
                "inputs": inputs if isinstance(inputs, str) else inputs.get(lang),
                "file_format": counting.file_format,
                "include_key": counting.include_key,
                "stopwords": digests.get(lang),
                "k": self.k,
            }
            for lang in counting.languages
        }
