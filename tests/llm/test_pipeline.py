"""End-to-end tests that the pipeline output reflects the result of every stage."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from corpus_pipeline import keep_identified, main, mix, run
from pairstats.llm.bpe import Vocabulary, decoded
from pairstats.sources.tables import create_literal_df
from tests.llm.support import generate_text, create_documents_df


def test_pipeline_handles_injected_cases_end_to_end(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 80, "aa"), "aa", "web") for n in range(80)]
    rows += [
        (n, generate_text(rng, 80, "bb"), "bb", f"books{n % 5}") for n in range(80, 180)
    ]
    clean_text = generate_text(rng, 200, "bb")
    pii_prefix = generate_text(rng, 80, "bb")
    secret_prefix = generate_text(rng, 80, "aa")
    injected_texts = {
        200: clean_text,
        201: clean_text,
        202: f"{clean_text} ach",
        203: "12345 ???",
        204: None,
        205: "καλημέρα σε όλους",
        # The email address and secrets are synthetic test data. The key contains a card number.
        206: f"{pii_prefix} kim@example.org",
        207: f"{secret_prefix} token=Zq87xKmm pwd = 'Kx78!qZ' abcd4111111111111111abcdef",
    }
    rows += [(doc_id, text, None, "forum") for doc_id, text in injected_texts.items()]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", str(tmp_path), str(tmp_path / "tokens")]
    )
    main()
    result_df = spark.read.parquet(str(tmp_path / "tokens"))
    decoded_rows = result_df.withColumn(
        "text", decoded(col("ids"), Vocabulary.load())
    ).collect()
    assert {
        row.doc_id: (row.lang, row.text)
        for row in decoded_rows
        if row.source == "forum"
    } == {
        200: ("bb", clean_text),
        206: ("bb", f"{pii_prefix} <EMAIL>"),
        207: ("aa", f"{secret_prefix} <SECRET> <SECRET> <SECRET>"),
    }
    source_counts = Counter(row.source for row in decoded_rows)
    assert 35 <= source_counts.pop("web") <= 40
    assert source_counts == {f"books{n}": 20 for n in range(5)} | {"forum": 3}
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in decoded_rows)

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in written_rows] == sorted(
        {row.position for row in decoded_rows}
    )
    block_sources = [
        *{row["position"] // 5: row["source"] for row in written_rows}.values()
    ]
    assert all(
        abs(block_sources[:n].count("web") - n / 4) < 1
        for n in range(len(block_sources))
    )


def test_mix_uses_configured_source_weights(spark, tmp_path):
    weights_df = create_literal_df(
        spark, [("web", 1), ("books", 2)], "source string, weight bigint"
    )
    weights_df.write.parquet(str(tmp_path / "source_weights.parquet"))
    docs = create_documents_df(
        spark, [(n, "text", "aa", ("web", "books", "spam")[n % 3]) for n in range(120)]
    )
    source_counts = Counter(
        row.source for row in mix(spark, docs, str(tmp_path)).collect()
    )
    assert source_counts == {"web": 20, "books": 40}


def test_corpus_without_language_labels_raises_instead_of_dropping_rows(
    spark, tmp_path
):
    docs = create_documents_df(spark, [(1, "some text", None, "web")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="lang"):
        run(spark, str(tmp_path))
    assert keep_identified(spark, docs, str(tmp_path)).collect() == docs.collect()
