"""JSON documents from their leaf rows: put together again, or summed up by structure.

Input are rows as ``flatten_json`` gives them (id, path, type, value), in any order.  The leaves
of a document are sorted along its tree; how many steps a leaf shares with the one before tells
which objects and arrays begin and end between them.  So one grouping by document is enough,
however deep documents are.  A document's leaves meet in one row, like the document itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A member in quotes, with a backslash before quotes and backslashes, or an array index.
_STEP = r"\['(?:[^'\\]++|\\[\\'])*+'\]|\[\d+\]"


def _steps(path: Column) -> Column:
    """A path as ``array<struct<position, label>>``: the array index, if any, and the step with ``[*]`` for any index."""
    def step(text):
        position = F.when(~F.startswith(text, F.lit("['")), F.translate(text, "[]", "").cast("long"))
        return F.struct(position.alias("position"), F.when(position.isNull(), text).otherwise("[*]").alias("label"))

    return F.transform(F.regexp_extract_all(path, F.lit(_STEP), F.lit(0)), step)


def _sorted_leaves(leaves: DataFrame, id_col: str) -> DataFrame:
    """``<id_col>, leaves``: per document its leaves along the tree.

    ``shared`` counts the steps that a leaf has in common with the one before; it is -1 for the
    first leaf, and all steps for a repeated row.
    """
    leaf = F.struct(_steps(F.col("path")).alias("steps"), "type", "value")
    documents = leaves.groupBy(id_col).agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))

    def compared(leaf, i):
        same = F.zip_with(leaf["steps"], F.get("leaves", i - 1)["steps"], lambda a, b: a.eqNullSafe(b))
        differ = F.array_position(same, F.lit(False)).cast("int")
        shared = F.when(i == 0, -1).when(differ == 0, F.size(leaf["steps"])).otherwise(differ - 1)
        return F.struct(leaf["steps"].alias("steps"), leaf["type"].alias("type"), leaf["value"].alias("value"), shared.alias("shared"))

    return documents.select(id_col, F.transform("leaves", compared).alias("leaves"))


def _json_text(text: Column) -> Column:
    """A string as JSON, in quotes."""
    listed = F.to_json(F.array(text))
    return listed.substr(F.lit(2), F.length(listed) - 2)


def rebuild_json(leaves: DataFrame, id_col: str) -> DataFrame:
    """``<id_col>, body``: the JSON document with exactly these leaves.

    Array elements keep their order, and missing indices close up.  Identical repeated rows count
    once.  Rows that fit into no document, such as a value at a path that others pass through,
    stop the job.
    """
    def is_member(step):
        return step["position"].isNull()

    def name(step):
        key = F.regexp_replace(step["label"].substr(F.lit(3), F.length(step["label"]) - 4), r"(?s)\\(.)", "$1")
        return F.when(is_member(step), F.concat(_json_text(key), F.lit(":"))).otherwise("")

    def text(leaf, i):
        steps, shared = leaf["steps"], leaf["shared"]
        following = F.coalesce(F.get("leaves", i + 1)["shared"], F.lit(-1))
        begin = F.transform(F.slice(steps, F.greatest(shared, F.lit(0)) + 1, F.size(steps) + 1), lambda step, k: F.concat(
            F.when((k == 0) & (shared >= 0), "").when(is_member(step), "{").otherwise("["), name(step)))
        value = F.when(leaf["value"].isNull(), "null").when(leaf["type"] == "string", _json_text(leaf["value"])).otherwise(leaf["value"])
        end = F.transform(F.reverse(F.slice(steps, following + 2, F.size(steps) + 1)), lambda step: F.when(is_member(step), "}").otherwise("]"))
        opened = F.concat(F.when(shared >= 0, ",").otherwise(""), F.array_join(begin, ""), value)
        return F.concat(F.when(shared == F.size(steps), "").otherwise(opened), F.array_join(end, ""))

    built = _sorted_leaves(leaves, id_col).select(id_col, F.array_join(F.transform("leaves", text), "").alias("body"))
    misfit = F.concat(F.lit("leaf rows fit into no JSON document: "), F.col(id_col).cast("string"))
    return built.select(id_col, F.when(F.try_parse_json("body").isNotNull(), F.col("body")).otherwise(F.raise_error(misfit)).alias("body"))


def profile_json(leaves: DataFrame, id_col: str) -> DataFrame:
    """``path, types, n_docs, n_values, doc_share``: which values documents have, and where.

    One row per path with a leaf, an object or an array in any document; ``[*]`` stands for any
    array index.  The result has as many rows as there are paths and is stored in the shared
    folder, since the share needs the number of documents.
    """
    def nodes(leaf):
        steps, depth = leaf["steps"], F.size(leaf["steps"])
        begun = F.when(leaf["shared"] < depth, F.sequence(leaf["shared"] + 1, depth)).otherwise(F.array().cast("array<int>"))
        return F.transform(begun, lambda d: F.struct(
            F.concat(F.lit("$"), F.array_join(F.transform(F.slice(steps, F.lit(1), d), lambda step: step["label"]), "")).alias("path"),
            F.when(d == depth, leaf["type"]).when(F.get(steps, d)["position"].isNull(), "object").otherwise("array").alias("type")))

    found = _sorted_leaves(leaves, id_col).select(id_col, F.inline(F.flatten(F.transform("leaves", nodes))))
    by_document = found.groupBy(id_col, "path").agg(F.collect_set("type").alias("types"), F.count(F.lit(1)).alias("n"))
    paths = by_document.groupBy("path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_values")).checkpoint()
    whole = paths.where("path = '$'").first()
    return paths.withColumn("doc_share", F.col("n_docs") / F.lit(whole.n_docs if whole else 1))
