"""Row filters and column masks driven by group membership.

Names of principals and groups compare trimmed and case-insensitively; groups
nest to any depth. A rule applies to a table when its '*' pattern matches the
whole table name, ignoring case. A row is visible when no row filter applies
to its table, or an applying filter granted to one of the reader's groups
allows the row's value. A column is masked when mask rules apply to it and none
is granted to one of the reader's groups; the rule with the smallest id gives
the replacement. Filters see raw values; masks are applied afterwards.

Rules and memberships are small, fixed-size tables. They are reduced per
(principal, table) to one row before they meet the data, so a data row is
joined at most once and never doubled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.functions.columns import matches_wildcard, normalized_name
from lakeshelf.operators.graph import closure

# Rule column names as they appear in the exports, and the table columns they mean.
RULE_COLUMNS = {
    "customerid": "customer_id",
    "fullname": "full_name",
    "email": "email",
    "signupdate": "signup_date",
    "city": "city",
    "country": "country",
    "phone": "phone",
}
MASKABLE = ("full_name", "email", "phone")


def principal_groups(memberships: DataFrame) -> DataFrame:
    """``principal, group_name`` for users and service principals, nested groups included."""
    m = memberships.select(normalized_name(F.col("principal")).alias("src"),
                           normalized_name(F.col("group_name")).alias("dst"),
                           F.lower(F.trim("member_type")).alias("member_type"))
    principals = m.where(F.col("member_type").isin("user", "service_principal")).select(F.col("src").alias("node"))
    reach = closure(m.select("src", "dst"), start=principals)
    return reach.select(F.col("node").alias("principal"), F.col("reached").alias("group_name")).distinct()


def all_principals(memberships: DataFrame) -> DataFrame:
    m = memberships.where(F.lower(F.trim("member_type")).isin("user", "service_principal"))
    return m.select(normalized_name(F.col("principal")).alias("principal")).distinct()


def _rules(access_rules: DataFrame) -> DataFrame:
    mapping = F.create_map(*[x for k, v in RULE_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    return access_rules.select(
        "rule_id", F.lower(F.trim("rule_kind")).alias("rule_kind"), "table_pattern",
        normalized_name(F.col("group_name")).alias("rule_group"),
        mapping[F.lower(F.trim("column_name"))].alias("rule_column"), "allowed_values", "mask_value")


def filter_columns(access_rules: DataFrame) -> list[str]:
    """Table columns that row-filter rules test (read from the small rules table)."""
    rows = (_rules(access_rules).where(F.col("rule_kind") == "row_filter")
            .select("rule_column").distinct().collect())
    return sorted({r["rule_column"] for r in rows if r["rule_column"]})


def applying_rules(access_rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Rules that apply to each of ``tables(table_key, table_name)``."""
    rules = _rules(access_rules)
    return tables.join(rules, matches_wildcard(F.col("table_name"), F.col("table_pattern")))


def access_by_table(access_rules: DataFrame, tables: DataFrame, readers: DataFrame,
                    groups: DataFrame) -> DataFrame:
    """One row per reader and table with its row-filter grants and column masks.

    ``tables(table_key, table_name)``, ``readers(principal)``,
    ``groups(principal, group_name)``. Returns ``principal, table_key,
    filtered, grants`` plus ``mask_<column>`` and ``masked_<column>`` for
    each maskable column.
    """
    rules = applying_rules(access_rules, tables)
    pairs = readers.select("principal").distinct().join(tables.select("table_key"))
    member = groups.select("principal", F.col("group_name").alias("rule_group"), F.lit(True).alias("member"))
    r = rules.join(readers.select("principal").distinct()).join(member, ["principal", "rule_group"], "left")
    is_member = F.col("member").isNotNull()
    aggs = [F.max((F.col("rule_kind") == "row_filter").cast("int")).alias("filtered"),
            F.collect_list(F.when((F.col("rule_kind") == "row_filter") & is_member,
                                  F.struct("rule_column", "allowed_values"))).alias("grants")]
    for c in MASKABLE:
        applies = (F.col("rule_kind") == "column_mask") & (F.col("rule_column") == c)
        aggs.append(F.max(applies.cast("int")).alias(f"has_{c}"))
        aggs.append(F.max((applies & is_member).cast("int")).alias(f"clear_{c}"))
        aggs.append(F.min(F.when(applies, F.struct("rule_id", "mask_value"))).alias(f"first_{c}"))
    per = r.groupBy("principal", "table_key").agg(*aggs)
    out = pairs.join(per, ["principal", "table_key"], "left")
    cols = [F.coalesce(F.col("filtered"), F.lit(0)).cast("boolean").alias("filtered"),
            F.coalesce(F.col("grants"), F.array()).alias("grants")]
    for c in MASKABLE:
        masked = (F.coalesce(F.col(f"has_{c}"), F.lit(0)) == 1) & (F.coalesce(F.col(f"clear_{c}"), F.lit(0)) == 0)
        cols.append(masked.alias(f"masked_{c}"))
        cols.append(F.col(f"first_{c}.mask_value").alias(f"mask_{c}"))
    return out.select("principal", "table_key", *cols)


def value_of(column_name: Column, available: list[str]) -> Column:
    """The row's value of the column a rule names (NULL for a column the rows do not carry)."""
    names = [c for c in RULE_COLUMNS.values() if c in available]
    if not names:
        return F.lit(None).cast("string")
    return reduce(lambda acc, c: acc.when(column_name == c, F.col(c)), names[1:],
                  F.when(column_name == names[0], F.col(names[0])))


def visible(available: list[str] = tuple(RULE_COLUMNS.values())) -> Column:
    """Row visibility under the reader's row-filter grants (``grants`` and ``filtered`` columns)."""
    allowed = F.exists(F.col("grants"), lambda g: g["allowed_values"].isNull()
                       | F.coalesce(F.array_contains(g["allowed_values"], value_of(g["rule_column"], list(available))),
                                    F.lit(False)))
    return ~F.col("filtered") | allowed


def masked_columns(columns: list[str]) -> list[Column]:
    """Columns with each maskable one replaced by its mask where the reader may not see it."""
    out = []
    for c in columns:
        if c in MASKABLE:
            out.append(F.when(F.col(f"masked_{c}"), F.col(f"mask_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out
