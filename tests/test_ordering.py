"""Results with a stated order come back in that order."""

from tests.oracle import data_dir
from wlmlens.operators import current


def _keys(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]



def test_missing_statistics_descending(spark):
    texts = [k[0] for k in _keys(current.missing_statistics_job(spark, data_dir("sf0.01")), ["missingstats_plan_node"])]
    assert len(texts) > 1 and texts == sorted(texts, reverse=True)
