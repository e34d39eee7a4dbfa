"""Test named queries against hand-computed results covering ties, thresholds and gaps."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pairstats.catalog import get_all_queries
from pairstats.sources.tables import SCHEMAS
from tests.support import assert_same_rows, write_parquet
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected example, run concurrently since each mostly waits on Spark."""

    def run_example(name, data_dir):
        for table in SCHEMAS:
            write_parquet(
                data_dir / f"{table}.parquet",
                table,
                EXAMPLES[name].tables.get(table, []),
            )
        return (
            get_all_queries()[name](spark, str(data_dir))
            .filter(EXAMPLES[name].where)
            .collect()
        )

    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in items]
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
