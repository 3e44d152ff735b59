"""Order lifecycle jobs: status changes, completions, workflow audit and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import lifecycle
from brewlytics.sources.results import save_results
from brewlytics.sources.tables import Tables


def apply_status_changes(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    t = Tables(spark, source)
    summary, orders, rejects = lifecycle.apply_status_changes(t.orders, t.order_requests)
    return save_results("apply-status-changes", output, summary, shop_orders=orders, rejects=rejects)


def completion_events(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return lifecycle.completion_events(t.orders, t.order_requests)


def audit_transitions(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return lifecycle.audit_transitions(t.orders, t.order_requests)


def delete_orders(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    t = Tables(spark, source)
    outcomes, orders, items = lifecycle.delete_orders(t.orders, t.items, t.order_requests)
    return save_results("delete-orders", output, outcomes, shop_orders=orders, order_items=items)


def order_turnaround(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return lifecycle.order_turnaround(t.orders, t.order_requests)


# Valid changes in order with the status before each (stored status for the first).
_SEQUENCED_CHANGES = """
    valid AS (
        SELECT r.seq, r.ts, r.order_id, trim(r.status, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS status
        FROM order_requests r
        WHERE r.method = 'PUT' AND r.order_id IN (SELECT id FROM shop_orders)
          AND trim(r.status, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
              IN ('pending', 'approved', 'completed', 'rejected')),
    seqd AS (
        SELECT v.*, coalesce(lag(v.status) OVER (PARTITION BY v.order_id ORDER BY v.ts, v.seq),
                             o.status) AS previous_status,
               lag(v.seq) OVER (PARTITION BY v.order_id ORDER BY v.ts, v.seq) IS NULL AS first_change
        FROM valid v JOIN shop_orders o ON o.id = v.order_id)"""

APPLY_STATUS_CHANGES_SQL = f"""
WITH {_SEQUENCED_CHANGES},
    last AS (SELECT order_id, arg_max(status, (ts, seq)) AS status, count(*) AS n FROM valid GROUP BY order_id)
SELECT o.id, o.status AS previous_status, coalesce(l.status, o.status) AS status,
       CAST(coalesce(l.n, 0) AS BIGINT) AS change_count
FROM shop_orders o LEFT JOIN last l ON l.order_id = o.id
"""

COMPLETION_EVENTS_SQL = f"""
WITH {_SEQUENCED_CHANGES}
SELECT seq, order_id, ts FROM seqd
WHERE status = 'completed' AND (CASE WHEN first_change THEN previous_status ELSE previous_status END)
      IS DISTINCT FROM 'completed'
"""

AUDIT_TRANSITIONS_SQL = f"""
WITH {_SEQUENCED_CHANGES}
SELECT seq, order_id, previous_status, status FROM seqd
WHERE NOT ((previous_status IS NOT DISTINCT FROM 'pending' AND status = 'approved')
        OR (previous_status IS NOT DISTINCT FROM 'pending' AND status = 'rejected')
        OR (previous_status IS NOT DISTINCT FROM 'approved' AND status = 'completed'))
"""

DELETE_ORDERS_SQL = """
WITH d AS (SELECT seq, ts, order_id,
                  row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS k
           FROM order_requests WHERE method = 'DELETE'),
    lines AS (SELECT order_id, count(DISTINCT id) AS n FROM order_items GROUP BY order_id)
SELECT d.seq, d.order_id, (d.k = 1 AND o.id IS NOT NULL) AS found,
       CAST(CASE WHEN d.k = 1 AND o.id IS NOT NULL THEN coalesce(l.n, 0) ELSE 0 END AS BIGINT) AS lines_removed
FROM d LEFT JOIN shop_orders o ON o.id = d.order_id LEFT JOIN lines l ON l.order_id = d.order_id
"""

ORDER_TURNAROUND_SQL = f"""
WITH {_SEQUENCED_CHANGES},
    first AS (SELECT order_id, min(ts) FILTER (status <> 'pending') AS answer, min(ts) FILTER (status = 'completed') AS done FROM valid GROUP BY 1),
    waits AS (SELECT hour(o.order_date) AS hour, greatest(epoch_us(f.answer) - epoch_us(o.order_date), 0) / 6e7 AS answer,
                     greatest(epoch_us(f.done) - epoch_us(o.order_date), 0) / 6e7 AS done, f.answer AS answered, f.done AS completed
              FROM shop_orders o LEFT JOIN first f ON f.order_id = o.id WHERE o.status = 'pending' AND o.order_date IS NOT NULL),
    lists AS (SELECT hour, count(*) AS n, list_sort(list(answer) FILTER (answered IS NOT NULL)) AS a,
                     list_sort(list(done) FILTER (completed IS NOT NULL)) AS d FROM waits GROUP BY 1)
SELECT CAST(hour AS INTEGER), n, coalesce(len(a), 0), coalesce(len(d), 0),
       a[(len(a) + 1) // 2], a[(9 * len(a) + 9) // 10], d[(len(d) + 1) // 2], d[(9 * len(d) + 9) // 10] FROM lists"""
