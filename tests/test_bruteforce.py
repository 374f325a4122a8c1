"""Queries without reference SQL, checked against plain-Python versions."""

import json
import re
from datetime import datetime, timezone

import duckdb
import pyarrow.parquet as pq

from commerce_lake.plans import ingest, refresh
from commerce_lake.sources.tables import table_path

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")


def decode(value):
    """Accepted event (event_id, event_ts) of one record value, or None."""
    if value is None or not value.strip():
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    ts = doc.get("timestamp")
    if not isinstance(ts, str) or not ISO.match(ts):
        return None
    try:
        parsed = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return doc.get("event_id"), parsed.astimezone(timezone.utc).replace(tzinfo=None)


def test_batch_ingest_matches_a_python_decoder(spark, odd_root, sf_small):
    for root in (odd_root, sf_small):
        rows = pq.read_table(table_path(root, "click_records")).to_pylist()
        want = sorted(
            (r["record_offset"], *e) for r in rows if (e := decode(r["record_value"])) is not None
        )
        got = sorted(
            (r.record_offset, r.event_id, r.event_ts)
            for r in ingest.clickstream_batch_ingest(spark, root).collect()
        )
        assert got == want


def test_quality_suites_match_direct_counts(spark, sf_small):
    results = {(r.suite, r.check_name): r for r in refresh.quality_suite_run(spark, sf_small).collect()}
    assert len(results) == 15 + 18 + 11 + 7
    con = duckdb.connect()
    orders = table_path(sf_small, "shop_orders")
    nulls = con.execute(f"SELECT count(*) FILTER (WHERE status IS NULL) FROM '{orders}'").fetchall()[0][0]
    repeated = con.execute(
        f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM '{orders}' "
        "WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)"
    ).fetchall()[0][0]
    bad_status = con.execute(
        f"SELECT count(*) FROM '{orders}' WHERE status NOT IN "
        "('pending', 'processing', 'shipped', 'delivered', 'cancelled')"
    ).fetchall()[0][0]
    assert results[("source", "not_null_shop_orders_status")].failing_rows == nulls
    assert results[("source", "unique_shop_orders_order_id")].failing_rows == repeated
    assert results[("source", "accepted_values_shop_orders_status")].failing_rows == bad_status
    assert {r.result for k, r in results.items() if k[0] == "expectations"} <= {"pass", "warn"}
