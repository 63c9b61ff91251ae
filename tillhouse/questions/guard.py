"""Restrict untrusted SQL to read-only queries over the star schema.

Users can influence model-generated SQL through prompt injection. These checks inspect Spark's
query plan rather than the SQL text. They are a second line of defence: run such jobs under an
account that can read only the warehouse and write only the exports.
"""

from collections.abc import Hashable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.privacy.policy import mask_for_role
from tillhouse.sources.store import Store
from tillhouse.warehouse.schema import AUDIT_COLUMNS, STAR_TABLES, VERSION_COLUMNS

VISIBLE_COLUMNS = {
    table: {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in AUDIT_COLUMNS | VERSION_COLUMNS
    }
    for table in STAR_TABLES
}

_SESSION_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
# Allowlist of logical plan nodes. Excludes other tables, scripts, table functions and recursion.
_ALLOWED_PLAN_NODES = set(
    """Project Filter Aggregate Expand Window Join Union Except Intersect Distinct Sort GlobalLimit
    LocalLimit Offset SubqueryAlias WithCTE CTERelationDef CTERelationRef OneRowRelation
    LocalRelation""".split()
)
_REFLECTION_EXPRESSIONS = ("CallMethodViaReflection", "TryReflect")
_CARTESIAN_JOIN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


class QueryRejectedError(Exception):
    """The statement is not an allowed query over the star schema, or is too expensive to run."""


class ReadOnlyWarehouse:
    """An isolated Spark session that exposes only the star schema, masked for one role.

    Masking is applied in the views, so no alias or expression can bypass it. As a trade-off,
    customers with identical masked names are merged when a statement groups by name alone.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, role: str):
        self._session = spark.newSession()
        for name, value in _SESSION_SETTINGS.items():
            self._session.conf.set(name, value)
        warehouse = Store(self._session, warehouse_dir)
        for table, columns in VISIBLE_COLUMNS.items():
            mask_for_role(warehouse.read(table).select(*columns), role).createTempView(
                table.name
            )

    def query(self, statement: str) -> DataFrame:
        """Return the statement's lazy result; raise :class:`QueryRejectedError` if not allowed."""
        try:
            # Commands execute eagerly, so first check that the statement parses as a query.
            self._session._jsparkSession.sessionState().sqlParser().parseQuery(
                statement
            )
            self._session.sql(f"SELECT * FROM (\n{statement}\n)")
            result_df = self._session.sql(statement)
        except AnalysisException as error:
            raise QueryRejectedError(short_error_message(error)) from error

        execution = result_df._jdf.queryExecution()
        for node in _walk_plan(execution.analyzed()):
            if node.nodeName() not in _ALLOWED_PLAN_NODES:
                raise QueryRejectedError(
                    f"{node.nodeName()} is no part of a query over the star schema"
                )
        plan_json = execution.analyzed().toJSON()
        if any(
            f'.expressions.{name}","num-children"' in plan_json
            for name in _REFLECTION_EXPRESSIONS
        ):
            raise QueryRejectedError("calling Java methods is not allowed")
        for node in _walk_plan(execution.optimizedPlan()):
            if node.nodeName() == "Join" and self._compares_all_pairs(node):
                raise QueryRejectedError(
                    "a join needs an equality, unless one side is a single row"
                )
        return result_df

    def _compares_all_pairs(self, join: JavaObject) -> bool:
        row_limits = [side.maxRows() for side in _seq_to_list(join.children())]
        if any(limit.isDefined() and limit.get() <= 1 for limit in row_limits):
            return False
        planner = self._session._jsparkSession.sessionState().planner()
        return planner.plan(join).next().nodeName() in _CARTESIAN_JOIN_NODES


def query_fingerprint(df: DataFrame) -> Hashable:
    """Return a key shared by queries that differ only in syntax, internal aliases or formatting."""
    return df._jdf.queryExecution().optimizedPlan().canonicalized(), *df.columns


def short_error_message(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plan or stack trace."""
    return str(error).strip().partition("\n")[0]


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the nodes of a plan and its subqueries, skipping the session's star schema views."""
    trusted_views = [table.name for table in VISIBLE_COLUMNS]
    if (
        plan.nodeName() == "View"
        and plan.desc().identifier().unquotedString() in trusted_views
    ):
        return
    yield plan
    for child in (*_seq_to_list(plan.children()), *_seq_to_list(plan.subqueries())):
        yield from _walk_plan(child)


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
