"""Nested groups, row filters, masks and alerts on small tables made up for the tests."""

from pyspark.sql import functions as F

from lakeshelf.operators import alerts as A
from lakeshelf.operators import governance as G

RULES_SCHEMA = ("rule_id long, rule_kind string, table_pattern string, group_name string, column_name string, "
                "allowed_values array<string>, mask_value string")


def memberships(spark):
    # Made-up principals and groups: nesting, a cycle, case and space variants, a repeated row.
    rows = [
        ("ann@example.org", "Sales_EU", "user"),
        (" ANN@example.org", "sales_eu", "user"),
        ("sales_eu", "everyone", "group"),
        ("everyone", "sales_eu", "group"),
        ("bob@example.org", "auditors", "user"),
        ("auditors", "sales_eu", "group"),
        ("svc-etl", "engineers", "service_principal"),
    ]
    return spark.createDataFrame(rows, "principal string, group_name string, member_type string")


def test_nested_groups_with_cycles(spark):
    got = sorted(tuple(r) for r in G.principal_groups(memberships(spark)).collect())
    assert got == [
        ("ann@example.org", "everyone"), ("ann@example.org", "sales_eu"),
        ("bob@example.org", "auditors"), ("bob@example.org", "everyone"), ("bob@example.org", "sales_eu"),
        ("svc-etl", "engineers"),
    ]


def rules(spark):
    rows = [
        (1, "row_filter", "*customers*", "SALES_EU", "Country", ["Norway", "Peru"], None),
        (2, "row_filter", "*customers*", "auditors", "Country", ["Peru"], None),
        (3, "column_mask", "*", "auditors", "Email", None, "***"),
        (4, "column_mask", "*", "nobody", "Email", None, "hidden"),
        (5, "row_filter", "other_*", "engineers", "Country", [], None),
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


def governed(spark, principal):
    tables = spark.createDataFrame([("cat.s.customers_1", "customers_1"), ("cat.s.other_1", "other_1")],
                                   "table_key string, table_name string")
    data = spark.createDataFrame([
        ("cat.s.customers_1", "C1", "a@x", "Norway"), ("cat.s.customers_1", "C2", "b@x", "Peru"),
        ("cat.s.customers_1", "C3", "c@x", None), ("cat.s.other_1", "C4", "d@x", "Peru"),
    ], "table_key string, customer_id string, email string, country string")
    for c in ("full_name", "signup_date", "city", "phone"):
        data = data.withColumn(c, F.lit(None).cast("string"))
    readers = spark.createDataFrame([(principal,)], "principal string")
    access = G.access_by_table(rules(spark), tables, readers, G.principal_groups(memberships(spark)))
    joined = data.join(access.drop("principal"), "table_key").where(G.visible())
    return {(r["table_key"], r["customer_id"]): r["email"]
            for r in joined.select("table_key", *G.masked_columns(["customer_id", "email"])).collect()}


def test_row_filter_never_doubles_and_masks_use_smallest_rule(spark):
    bob = governed(spark, "bob@example.org")
    # Two groups grant Peru; the row appears once. A filter on other_* grants bob nothing there.
    assert sorted(bob) == [("cat.s.customers_1", "C1"), ("cat.s.customers_1", "C2")]
    assert bob[("cat.s.customers_1", "C1")] == "a@x"
    ann = governed(spark, "ann@example.org")
    assert ann[("cat.s.customers_1", "C1")] == "***"
    assert ("cat.s.customers_1", "C3") not in ann


def test_empty_allowed_values_hide_everything(spark):
    assert governed(spark, "svc-etl") == {}


def test_alert_states_and_messages(spark):
    spark.createDataFrame([(1,), (2,), (3,)], "n long").createOrReplaceTempView("alert_numbers")
    alert_rules = spark.createDataFrame([
        (1, "many", "SELECT count(*) AS c FROM alert_numbers", "c", ">", 2.0, None, "{{ALERT_NAME}} {{ALERT_STATUS}} {{QUERY_RESULT_VALUE}}"),
        (2, "avg", "SELECT avg(n) * 1.25 AS v FROM alert_numbers", "v", "<", 1.0, None, "{{QUERY_RESULT_VALUE}}"),
        (3, "none", "SELECT n FROM alert_numbers WHERE n > 9", "n", ">", 0.0, "OK", "{{ALERT_STATUS}}:{{QUERY_RESULT_VALUE}}"),
        (4, "broken", "SELEC 1", "x", ">", 0.0, None, "x"),
        (5, "missing", "SELECT 1 AS a", "b", ">", 0.0, None, "x"),
    ], "alert_id long, alert_name string, query_text string, value_column string, comparator string, "
       "threshold double, empty_state string, message_template string")
    out = {r["alert_id"]: r for r in A.evaluate(spark, alert_rules, {}).collect()}
    assert (out[1]["state"], out[1]["message"]) == ("TRIGGERED", "many TRIGGERED 3")
    assert (out[2]["state"], out[2]["message"]) == ("OK", "2.50")
    assert (out[3]["state"], out[3]["message"]) == ("OK", "OK:")
    assert out[4]["state"] == out[5]["state"] == "ERROR" and out[4]["message"] is None
