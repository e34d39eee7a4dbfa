"""Convert raw documents to training token ids in five materialized stages.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, including extra ones, and empty input yields empty output.
Null ids, sources and languages never cause a stage to fail, and no stage truncates long texts.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from pairstats.llm.bpe import Vocabulary, encode
from pairstats.llm.documents import pack_row, read_input, unpack_rows, sanitized_text
from pairstats.llm.language import LanguageModel, identify_languages
from pairstats.llm.mixing import sample_mixture, resolve_target_weights
from pairstats.llm.near_duplicates import drop_near_duplicates
from pairstats.llm.pii import redact_personal_data
from pairstats.session import get_session
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.5

log = logging.getLogger(__name__)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill in null ``lang`` values.

    The model is trained on documents with a language label. Texts that are null, empty or contain
    no letters are dropped. If no document is labeled, the input is returned unchanged.
    """
    model = LanguageModel.train(docs)
    if not model.languages:
        log.warning("no document names a language, so none is dropped for its language")
        return docs
    predictions = identify_languages(docs.select(pack_row(docs), "text"), model)
    accepted = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return unpack_rows(
        accepted.withColumn("lang", coalesce("row.lang", "lang_pred")), "lang"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest id per group.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII and secrets that match known patterns with placeholders, and update ``n_chars``.

    No rows are dropped. Rows without a match, including null and empty texts, are left unchanged.
    """
    return redact_personal_data(docs, with_secrets=True)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample sources to their target weights, and add a ``position`` to each sampled document.

    Weights come from the ``source_weights`` table in the data directory, if it exists. Otherwise
    only sources with over a quarter of the documents are downsampled. Null texts, empty texts and
    duplicate rows are sampled like any other row.
    """
    return sample_mixture(docs, resolve_target_weights(docs, data_dir))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as token ``ids``, and check that they decode back to its text.

    Null and empty texts have no tokens. ``position`` is the training order, or null if the mixing
    stage was not applied.
    """
    position = col("position") if "position" in docs.columns else lit(None).cast("long")
    selected = docs.select(
        "doc_id", "lang", "source", position.alias("position"), "text"
    )
    return encode(selected, Vocabulary.load(), round_trip=True).select(
        *selected.drop("text").columns,
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == sanitized_text()).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet.

    Raises ``ValueError`` if a non-empty corpus has no language labels, since it cannot be filtered.
    """
    docs = read_input(spark, data_dir)
    if docs.filter("lang IS NOT NULL").isEmpty() and not docs.isEmpty():
        raise ValueError(
            "no document has a value in lang, from which languages could be learned"
        )
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the token ids in training order."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    tokens = run(get_session("corpus pipeline"), args.data)
    write_table(tokens.orderBy("position"), args.output)


if __name__ == "__main__":
    main()
