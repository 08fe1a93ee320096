"""Flatten schemaless JSON documents into one row per leaf value.

Each document is parsed as strict JSON into a ``VARIANT``.  The first levels of
nesting are unfolded one after another within a single narrow plan, where a node
without children stays as it is; a recursive CTE walks whatever lies deeper, so
documents of any depth and shape are handled by Spark itself.  A leaf is a
string, number, boolean, null, empty object or empty array.

Paths start at ``$`` and add ``['key']`` per object member (a quote or
backslash in the key gets a backslash before it) and ``[i]`` per array
element, from 0.  A key repeated within one object keeps its last value.
A null, empty or malformed document (truncated, single quotes, bare keys,
text after the value) yields no rows: the document is parsed inside a JSON
array that must end with a marker no document can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.envelope import END_MARKER

#: Levels of nesting that one narrow plan unfolds; only what lies deeper is walked level by level.
UNFOLDED_LEVELS = 10

_STEP = r"""CASE WHEN e.key IS NULL THEN '[' || e.pos || ']'
     ELSE '[''' || replace(replace(e.key, '\\', '\\\\'), '''', '\\''') || ''']' END"""

# The document inside a JSON array, whose last element is a marker.
_ROOTS = r"""
SELECT id, '$' AS path, variant_get(wrapped, '$[0]') AS node, brackets
FROM (
  SELECT {id_col} AS id, length({body_col}) - length(translate({body_col}, '[{{', '')) AS brackets,
         try_parse_json(concat('[', {body_col}, '\n,"' || :end_marker || '"]')) AS wrapped
  FROM {docs}
)
WHERE try_variant_get(wrapped, '$[1]', 'string') = :end_marker
  AND try_variant_get(wrapped, '$[2]', 'variant') IS NULL
"""

# One level further: the children of a node, or the node itself when it has none.
_UNFOLD = f"""
SELECT n.id, CASE WHEN e.pos IS NULL THEN n.path ELSE n.path || {_STEP} END AS path,
       CASE WHEN e.pos IS NULL THEN n.node ELSE e.value END AS node, n.brackets
FROM (%s) n, LATERAL variant_explode_outer(n.node) e
"""

_FLATTEN_SQL = f"""
WITH RECURSIVE shallow AS (%s),
deep(id, path, node) AS (
  SELECT n.id, n.path || {_STEP}, e.value
  FROM shallow n, LATERAL variant_explode(n.node) e
  WHERE n.brackets > {UNFOLDED_LEVELS}
  UNION ALL
  SELECT n.id, n.path || {_STEP}, e.value
  FROM deep n, LATERAL variant_explode(n.node) e
)
SELECT id, path, type, value
FROM (
  SELECT id, path,
         CASE WHEN startswith(kind, 'OBJECT') THEN 'object'
              WHEN startswith(kind, 'ARRAY') THEN 'array'
              WHEN kind = 'STRING' THEN 'string'
              WHEN kind = 'BOOLEAN' THEN 'boolean'
              WHEN kind = 'VOID' THEN 'null'
              ELSE 'number' END AS type,
         CASE WHEN kind = 'STRING' THEN cast(node AS string)
              WHEN kind = 'VOID' THEN NULL
              ELSE to_json(node) END AS value,
         CASE WHEN startswith(kind, 'OBJECT') THEN kind = 'OBJECT<>'
              WHEN startswith(kind, 'ARRAY') THEN size(try_variant_get(node, '$', 'array<variant>')) = 0
              ELSE true END AS is_leaf
  FROM (SELECT id, path, node, schema_of_variant(node) AS kind
        FROM (SELECT id, path, node FROM shallow UNION ALL SELECT id, path, node FROM deep))
)
WHERE is_leaf
"""


def flatten_json(spark: SparkSession, docs: DataFrame, id_col: str, body_col: str) -> DataFrame:
    """``<id_col>, path, type, value``: one row per leaf of each JSON document.

    The recursion is bounded by document depth only: the session's row and
    level limits on recursive queries are lifted, since the node count grows
    with the data and documents may nest deeper than a hundred levels.
    Repeated keys need ``spark.sql.variant.allowDuplicateKeys`` (last wins);
    it is switched on here.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    nodes = _ROOTS.replace("{id_col}", f"`{id_col}`").replace("{body_col}", f"`{body_col}`")
    for _ in range(UNFOLDED_LEVELS):
        nodes = _UNFOLD.replace("%s", nodes)
    sql = _FLATTEN_SQL.replace("%s", nodes)
    flat = spark.sql(sql, args={"end_marker": END_MARKER}, docs=docs.select(id_col, body_col))
    return flat.withColumnRenamed("id", id_col)
