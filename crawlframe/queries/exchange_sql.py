"""DuckDB reference queries for decoding keyed JSON."""

_SCALAR_FIELDS = "url digest date title keywords description length code content boiled type errorMessage".split()

_IS_CORRUPT = f"""
    json_type(object) IS DISTINCT FROM 'OBJECT'
    OR list_has_any([{", ".join(f"json_type(object, '$.{field}')" for field in _SCALAR_FIELDS)}], ['ARRAY', 'OBJECT'])
    OR coalesce(json_type(object, '$.outlinks'), 'NULL') NOT IN ('NULL', 'ARRAY')
    OR NOT list_has_all(['NULL', 'OBJECT'], json_type(object, '$.outlinks[*]'))"""

DECODED_CAPTURES = f"""
SELECT * RENAME (errorMessage AS error_message)
FROM (SELECT key, corrupt, {", ".join(f"sound ->> '$.{field}' AS {field}" for field in _SCALAR_FIELDS)},
             from_json(sound -> '$.outlinks', '[{{"url": "VARCHAR", "text": "VARCHAR"}}]') AS outlinks
      FROM (SELECT key, {_IS_CORRUPT} AS corrupt, CASE WHEN NOT corrupt THEN object END AS sound
            FROM (SELECT key, try_cast(value AS JSON) AS object FROM capture_json)))"""

VALID_CAPTURES = (
    f"SELECT * EXCLUDE (key, corrupt) FROM ({DECODED_CAPTURES}) WHERE NOT corrupt"
)
