"""Reading telemetry: declared schemas, mapping sources and the dedup key guard."""

import pytest

from tests.oracle import data_dir
from wlmlens.schemas import TELEMETRY_SCHEMAS
from wlmlens.sources import drop_repeats, load, read_telemetry


@pytest.mark.parametrize("table", ["query_log", "queue_log", "scan_steps", "alerts", "plan_nodes", "blocks"])
def test_tables_read_with_declared_schema(spark, table):
    df = read_telemetry(spark, data_dir("sf0.001"), table)
    assert df.schema == TELEMETRY_SCHEMAS[table]
    assert df.count() > 0


def test_mapping_source_passes_frames_through(spark):
    q = read_telemetry(spark, data_dir("sf0.001"), "query_log")
    assert read_telemetry(spark, {"query_log": q}, "query_log") is q


def test_repeats_collapse_on_the_key_and_need_it(spark):
    q = read_telemetry(spark, data_dir("odd"), "query_log")
    n = load(spark, data_dir("odd"), "query_log", ["query", "starttime"]).count()
    assert n == q.select("query").distinct().count() < q.count()
    with pytest.raises(ValueError):
        drop_repeats(q.select("starttime", "endtime"), "query_log")
    alerts = read_telemetry(spark, data_dir("odd"), "alerts")
    assert drop_repeats(alerts, "alerts").count() == alerts.distinct().count()
