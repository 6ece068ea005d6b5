"""Query-based alerts: run each alert's SQL, test its condition, fill in its message.

Alert definitions are a small table (one row per alert); each alert's query is
an ordinary Spark SQL query over the named tables and runs as its own job, so
one broken alert cannot stop the others. Only the first result row's value of
each query reaches the driver; states and messages are computed in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_SCHEMA = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ran", T.BooleanType()),
])


def first_values(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """``alert_id, value, ran``: the value column of each query's first row (``ran`` false on error)."""
    out = []
    for rule in rules.select("alert_id", "query_text", "value_column").collect():
        try:
            result = spark.sql(rule["query_text"])
            names = {c.lower(): c for c in result.columns}
            column = names.get((rule["value_column"] or "").lower())
            if column is None:
                out.append((rule["alert_id"], None, False))
                continue
            first = result.select(F.col(f"`{column}`").cast("double")).limit(1).collect()
            out.append((rule["alert_id"], first[0][0] if first else None, True))
        except Exception:
            out.append((rule["alert_id"], None, False))
    return spark.createDataFrame(out, VALUE_SCHEMA)


def format_value(value: F.Column) -> F.Column:
    """No decimals for integral values, two otherwise, empty for NULL."""
    return (F.when(value.isNull(), F.lit(""))
            .when(value == F.floor(value), F.format_string("%.0f", value))
            .otherwise(F.format_string("%.2f", value)))


def condition_holds(value: F.Column, comparator: F.Column, threshold: F.Column) -> F.Column:
    return (F.when(comparator == ">", value > threshold)
            .when(comparator == ">=", value >= threshold)
            .when(comparator == "<", value < threshold)
            .when(comparator == "<=", value <= threshold)
            .when(comparator == "==", value == threshold)
            .when(comparator == "!=", value != threshold))


def evaluate(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per alert: ``alert_id, alert_name, value, state, message``.

    ``tables`` are registered as temporary views under their names so the
    alert queries can refer to them.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    values = first_values(spark, rules)
    j = rules.join(values, "alert_id", "left")
    holds = condition_holds(F.col("value"), F.col("comparator"), F.col("threshold"))
    state = (F.when(~F.coalesce(F.col("ran"), F.lit(False)), F.lit("ERROR"))
             .when(F.col("value").isNull(), F.coalesce(F.col("empty_state"), F.lit("UNKNOWN")))
             .when(holds, F.lit("TRIGGERED")).otherwise(F.lit("OK")))
    j = j.withColumn("state", state)
    message = F.replace(F.replace(F.replace(F.col("message_template"), F.lit("{{ALERT_NAME}}"), F.col("alert_name")),
                                  F.lit("{{ALERT_STATUS}}"), F.col("state")),
                        F.lit("{{QUERY_RESULT_VALUE}}"), format_value(F.col("value")))
    return j.select("alert_id", "alert_name", F.when(F.col("state") != "ERROR", F.col("value")).alias("value"),
                    "state", F.when(F.col("state") != "ERROR", message).alias("message"))
