"""Test running corpus queries from the command line."""

import pytest

from pairstats.llm.__main__ import main
from pairstats.llm.secret_scan import secret_spans
from tests.support import assert_same_rows


def test_writes_result_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "secrets")
    args = ["secret_spans", "--data", sample_dir, "--output", output_path]
    main(args)
    with pytest.raises(FileExistsError):
        main(args)
    assert_same_rows(
        spark.read.parquet(output_path), secret_spans(spark, sample_dir).collect()
    )
