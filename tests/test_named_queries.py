"""Compare each exact query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparekeep.registry import named_queries
from sparekeep.sql import has_sql, load_sql
from tests.support.duck import assert_matches_sql
from tests.support.sessions import CLUSTER_LIKE_CONF, configured

QUERIES = named_queries()


def compare(session, folder, name):
    assert_matches_sql(QUERIES[name](session, folder), folder, load_sql(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, shop_folder, awkward_folder, empty_folder):
    """Yield a future per selected case, run concurrently as one small query leaves most cores idle."""
    cluster_like_session = spark.newSession()
    setups = {
        "shop": (spark, shop_folder),
        "awkward": (cluster_like_session, awkward_folder),
        "empty": (spark, empty_folder),
    }
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    with configured(cluster_like_session, CLUSTER_LIKE_CONF), ThreadPoolExecutor(
        5
    ) as pool:
        yield {
            (tables, name): pool.submit(compare, *setups[tables], name)
            for tables, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("tables", ["shop", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
