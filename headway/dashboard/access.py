"""Row-level security and ad-hoc SQL over named tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, when

from headway.functions.columns import all_of, any_of, all_not_null

_SOURCELESS_LEAVES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}


class RowFilterRule(NamedTuple):
    """A SQL predicate that restricts the rows visible to a role. Rules in the same group are combined with OR."""

    role: str
    group: str | None
    condition: str


@dataclass(frozen=True)
class RowPolicy:
    """Roles and their row filter rules. A known role with no rules sees all rows; an unknown role is denied access."""

    roles: Sequence[str]
    rules: Sequence[RowFilterRule]

    def __post_init__(self) -> None:
        if unknown_roles := {rule.role for rule in self.rules} - set(self.roles):
            raise ValueError(
                f"rules name unknown roles: {', '.join(sorted(unknown_roles))}"
            )

    def condition(self, role: str) -> Column:
        """Build the role's predicate: rows must match every ungrouped rule and at least one rule in each group."""
        if role not in self.roles:
            raise PermissionError(f"unknown role {role!r}")
        groups = defaultdict(list)
        for index, rule in enumerate(self.rules):
            if rule.role == role:
                groups[index if rule.group is None else rule.group].append(
                    expr(rule.condition)
                )
        return all_of(any_of(predicates) for predicates in groups.values())

    def visible_to(self, role: str, df: DataFrame) -> DataFrame:
        """Return the rows visible to `role`."""
        return df.filter(self.condition(role))

    def per_role(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per authorized role, identified by `role_name`, in a single scan."""
        roles = array(*(when(self.condition(role), role) for role in self.roles))
        return df.withColumn("role_name", explode(roles)).filter(
            all_not_null("role_name")
        )


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    args: Mapping[str, Any] | None = None,
    row_cap: int = 1000,
) -> DataFrame:
    """Run a query against `tables` and return at most `row_cap` rows. `args` binds its `:name` parameters.

    The tables are bound as common table expressions, so no temporary view is left in the session and non-query
    statements fail to parse. Queries that read any other table or file are rejected. Spark functions are
    not restricted, so this does not make untrusted SQL safe to run.
    """
    if not all(name.isidentifier() for name in tables):
        raise ValueError(
            f"table names must be identifiers, unlike some of {', '.join(tables)}"
        )
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")

    def bind_tables(dfs: Iterable[DataFrame]) -> DataFrame:
        table_kwargs = {f"table_{name}": df for name, df in zip(tables, dfs)}
        return spark.sql(f"WITH {ctes} (\n{query}\n)", dict(args or {}), **table_kwargs)

    # Substitute empty DataFrames for the tables, so any source left in the plan is one the query references directly.
    null_columns = (
        [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
        for df in tables.values()
    )
    if (
        _get_leaf_node_types(
            bind_tables(spark.range(0).select(*columns) for columns in null_columns)
        )
        - _SOURCELESS_LEAVES
    ):
        raise PermissionError(f"a query may read only {', '.join(tables)}")
    return bind_tables(tables.values()).limit(row_cap)


def _get_leaf_node_types(df: DataFrame) -> set[str]:
    def to_list(scala_seq: Any) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    return {
        leaf.nodeName()
        for root in (plan, *to_list(plan.subqueriesAll()))
        for leaf in to_list(root.collectLeaves())
    }
