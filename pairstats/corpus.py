"""Access to the tables in a data directory and the derived DataFrames most analyses start from."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pairstats.operators.counts import BY_DECADE, BY_LANG, count_pairs
from pairstats.operators.records import valid_rows
from pairstats.operators.scoring import score_pairs
from pairstats.operators.stopwords import Stopwords
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import read_table, get_table_path


@dataclass
class Corpus:
    """A directory containing the tables defined in :data:`pairstats.sources.tables.SCHEMAS`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return get_table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def stopwords(self) -> Stopwords:
        """The standard stopword lists."""
        return Stopwords.from_lines(self.table("stopword_lines"))

    def valid_rows(self) -> DataFrame:
        """Return the valid yearly counts, before stopword filtering."""
        return valid_rows(self.table("pair_years"))

    def kept_rows(self) -> DataFrame:
        """Return the valid yearly counts, excluding pairs that contain a stopword."""
        return self.stopwords.drop(self.valid_rows())

    def kept_periodicals(self) -> DataFrame:
        """Like :meth:`kept_rows`, for the separate periodicals corpus (more pairs per word)."""
        return self.stopwords.drop(valid_rows(self.table("periodical_pairs")))

    def yearly_counts(self) -> DataFrame:
        """Materialize ``c12`` per language, year and pair."""
        return materialize(count_pairs(self.kept_rows(), ["lang", "pub_year"]))

    def decade_counts(self) -> DataFrame:
        """Materialize ``c12`` per language, decade and pair."""
        return materialize(count_pairs(self.kept_rows(), BY_DECADE))

    def pooled_counts(self) -> DataFrame:
        """Materialize ``c12`` per language and pair, summed over all years."""
        return materialize(count_pairs(self.kept_rows(), BY_LANG))

    def decade_scores(self) -> DataFrame:
        """Return :meth:`decade_counts` with totals and ``llr`` added."""
        return score_pairs(self.decade_counts(), BY_DECADE)

    def pooled_scores(self) -> DataFrame:
        """Return :meth:`pooled_counts` with totals and ``llr`` added."""
        return score_pairs(self.pooled_counts(), BY_LANG)
