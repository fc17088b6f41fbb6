"""Reference SQL (DuckDB) for the legacy JSON feed, used by the tests."""

_PARSED = r"""
WITH msgs AS (
  SELECT * FROM pageview_json_lines
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY received_at) = 1
),
t AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS v FROM msgs),
valid AS (SELECT *, TRY_CAST(v AS JSON) AS j FROM t WHERE json_valid(v)),
objs AS (SELECT * FROM valid WHERE json_type(j) = 'OBJECT'),
p AS (
  SELECT t.*, o.j, o.j IS NOT NULL AS ok FROM t LEFT JOIN objs o USING (topic, "partition", "offset")
)
"""

PARSE_JSON_MESSAGES_SQL = _PARSED + r"""
SELECT topic, "partition", "offset", ok AS parse_ok,
  CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.user_id')::BIGINT END AS user_id,
  CASE WHEN json_type(j, '$.postcode') = 'VARCHAR' THEN j ->> '$.postcode' END AS postcode,
  CASE WHEN json_type(j, '$.webpage') = 'VARCHAR' THEN j ->> '$.webpage' END AS webpage,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.timestamp')::BIGINT END AS "timestamp"
FROM p
"""

JSON_FIELD_INVENTORY_SQL = _PARSED + r"""
, k AS (SELECT j, unnest(json_keys(j)) AS field FROM p WHERE ok),
ty AS (SELECT field, json_type(j, '$."' || replace(field, '"', '\"') || '"') AS jt FROM k)
SELECT field, CASE WHEN jt IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' WHEN jt = 'DOUBLE' THEN 'fraction'
                   WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'NULL' THEN 'null'
                   WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' ELSE 'other' END AS json_type,
       count(*) AS messages, field IN ('user_id', 'postcode', 'webpage', 'timestamp') AS known
FROM ty GROUP BY ALL
"""
