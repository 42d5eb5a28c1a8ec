"""Jobs over ``svm_lines`` (line_id, value): parsing sparse labeled text, dense expansion and a
two-class decision tree."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import dense_from_sparse
from quarry.session import output_dir, table
from quarry.sources.libsvm import parse_sparse_lines, read_libsvm, write_libsvm

SEED = 42


def parsed_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None):
    """``(good, num_features)``: good rows, and the largest file index over them.
    Bad lines go to ``quarantine`` (default: a new folder) with their text and reason."""
    good, bad = parse_sparse_lines(table(spark, tables_dir, "svm_lines"), materialize=True)
    bad.write.parquet(quarantine or output_dir(spark, "svm_quarantine"))
    n = good.agg(F.max(F.element_at("indices", -1))).first()[0]
    return good, (int(n) + 1 if n is not None else 0)


def sparse_svm_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines as label, 0-based indices and values, with the feature count on every row."""
    good, n = parsed_lines(spark, tables_dir)
    return good.withColumn("num_features", F.lit(n).cast("int"))


def sparse_to_dense_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines as dense arrays of num_features values (0 where a line gives none)."""
    good, n = parsed_lines(spark, tables_dir)
    return good.select("line_id", "label", dense_from_sparse("indices", "values", n).alias("features"))


def decision_tree_libsvm(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Gini tree (depth 5, 100 bins, continuous features) on the good lines read back through the
    LIBSVM source; scores its own training rows.  The model is saved for later scoring."""
    good, n = parsed_lines(spark, tables_dir)
    folder = output_dir(spark, "svm_libsvm")
    write_libsvm(good, folder)
    data = read_libsvm(spark, folder, n).cache()
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=100, seed=SEED).fit(data)
    model.write().save(model_path or f"{folder}-model")
    scored = model.transform(data)
    summary = scored.agg(F.count(F.lit(1)).alias("rows"),
                         F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("training_error")).first()
    data.unpersist()
    return spark.createDataFrame([(summary["rows"], summary["training_error"], model.depth, model.numNodes)],
                                 "rows long, training_error double, depth int, num_nodes int")


_PARSE_SQL = r"""
WITH t AS (SELECT line_id, trim(value) AS v FROM svm_lines),
p AS (SELECT line_id, string_split_regex(v, ' +') AS toks FROM t WHERE v <> ''),
r AS (SELECT line_id, TRY_CAST(toks[1] AS DOUBLE) AS label, toks[2:] AS items FROM p),
s AS (SELECT line_id, label,
             list_transform(items, lambda it: TRY_CAST(regexp_extract(it, '^(\d+):([^:]+)$', 1) AS INTEGER)) AS idx,
             list_transform(items, lambda it: TRY_CAST(regexp_extract(it, '^(\d+):([^:]+)$', 2) AS DOUBLE)) AS vals
      FROM r),
good AS (SELECT * FROM s
         WHERE label IS NOT NULL
           AND len(list_filter(idx, lambda x: x IS NULL OR x < 1)) = 0
           AND len(list_filter(vals, lambda x: x IS NULL)) = 0
           AND (len(idx) < 2 OR len(list_filter(range(2, len(idx) + 1), lambda i: idx[i] <= idx[i - 1])) = 0)),
nf AS (SELECT CAST(coalesce(max(list_max(idx)), 0) AS INTEGER) AS num_features FROM good)"""

SPARSE_SVM_PARSE_SQL = _PARSE_SQL + """
SELECT line_id, label, list_transform(idx, lambda x: x - 1) AS indices, vals AS "values", num_features FROM good, nf
"""

SPARSE_TO_DENSE_VECTORS_SQL = _PARSE_SQL + """
SELECT line_id, label,
       list_transform(range(1, num_features + 1),
                      lambda j: coalesce(vals[list_position(idx, CAST(j AS INTEGER))], 0.0)) AS features
FROM good, nf
"""
