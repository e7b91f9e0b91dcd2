"""Causes of waits, slower statements and sort key advice against reference SQL."""

import pytest

from tests.oracle import assert_same, data_dir
from wlmlens.operators import advice

CASES = [
    (advice.queue_wait_causes_job, advice.QUEUE_WAIT_CAUSES_SQL),
    (advice.slower_statements_job, advice.SLOWER_STATEMENTS_SQL),
    (advice.sort_key_advice_job, advice.SORT_KEY_ADVICE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_advice_matches_reference_sql(spark, job, sql, scale):
    assert assert_same(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0 or scale == "odd"
