"""Plain-SQL statements of what some jobs return, for cross-checking.

Each constant is standard SQL over the input tables registered as views
under their names (``businesses``, ``request_messages``,
``tenant_activations``, ``delivery_responses``) and states the job's result
directly, without the distributed machinery.  The tests run them on a
separate SQL engine and compare results.
"""

TABLE_SCAN = "SELECT * FROM businesses"

KEYED_ROWS = "SELECT * FROM businesses WHERE tenant_id IS NOT NULL"

TENANT_FILTER_MOST_FREQUENT = """
WITH top AS (
  SELECT tenant_id FROM businesses WHERE tenant_id IS NOT NULL
  GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1)
SELECT b.* FROM businesses b JOIN top t ON b.tenant_id = t.tenant_id
"""

PROJECT_COLUMNS = "SELECT id, name, balance, updated_at FROM businesses"

RECENT_CHANGES_7D = """
SELECT * FROM businesses
WHERE updated_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
"""

LATE_ROWS_1H = """
SELECT id, tenant_id, version, updated_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(updated_at)) / 1e6 AS lag_s
FROM businesses
WHERE updated_at IS NOT NULL
  AND (epoch_us(ingested_at) - epoch_us(updated_at)) / 1e6 > 3600
"""

RECENT_CHANGE_COUNTS_7D = """
SELECT tenant_id, count(*) AS rows, count(DISTINCT id) AS records, max(updated_at) AS last_update
FROM businesses
WHERE updated_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY tenant_id
"""

MESSAGE_REDELIVERIES = """
SELECT message_id, count(*) AS copies, max(receive_count) AS max_receive_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM request_messages GROUP BY message_id HAVING count(*) >= 2
"""

TENANT_ROW_COUNTS = """
SELECT tenant_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) / (SELECT count(*) FROM businesses)::DOUBLE AS share
FROM businesses GROUP BY tenant_id
"""

HOT_TENANTS_1PCT = """
WITH c AS (
  SELECT tenant_id, count(*) AS rows,
         count(*) / (SELECT count(*) FROM businesses)::DOUBLE AS share
  FROM businesses WHERE tenant_id IS NOT NULL GROUP BY tenant_id)
SELECT tenant_id, rows, share, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM c WHERE share >= 0.01
"""

TENANT_FIRST_ACTIVATION = """
WITH a AS (SELECT * FROM tenant_activations WHERE tenant_id IS NOT NULL AND tenant_id <> ''),
f AS (
  SELECT tenant_id, min(activated_at) AS activated_at, count(DISTINCT activation_id) AS activations,
         arg_min(channel, (activated_at, activation_id)) AS channel
  FROM a GROUP BY tenant_id)
SELECT f.*, f.tenant_id IN (SELECT tenant_id FROM businesses WHERE tenant_id IS NOT NULL) AS owns_rows
FROM f
"""

ACTIVE_TENANT_FILTER = """
WITH f AS (
  SELECT tenant_id, min(activated_at) AS activated_at FROM tenant_activations
  WHERE tenant_id IS NOT NULL AND tenant_id <> '' GROUP BY tenant_id)
SELECT b.*, f.activated_at FROM businesses b JOIN f ON b.tenant_id = f.tenant_id
WHERE b.ingested_at >= f.activated_at
"""

ACTIVATION_REPLAY = """
WITH f AS (
  SELECT tenant_id, min(activated_at) AS activated_at FROM tenant_activations
  WHERE tenant_id IS NOT NULL AND tenant_id <> '' GROUP BY tenant_id)
SELECT b.*, f.activated_at, greatest(b.ingested_at, f.activated_at) AS released_at
FROM businesses b JOIN f ON b.tenant_id = f.tenant_id
"""

BATCH_BY_SIZE_100 = """
WITH n AS (
  SELECT tenant_id, ingested_at,
         row_number() OVER (PARTITION BY tenant_id ORDER BY ingested_at, id, version NULLS FIRST) - 1 AS pos
  FROM businesses WHERE tenant_id IS NOT NULL)
SELECT tenant_id, pos // 100 AS batch_no, CAST(count(*) AS INTEGER) AS n_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM n GROUP BY tenant_id, pos // 100
"""

LATEST_RECORDS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                                       version DESC NULLS LAST,
                                                       ingested_at DESC) AS rn
  FROM businesses) WHERE rn = 1
"""
