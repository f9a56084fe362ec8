"""Ad-hoc, read-only SQL over the three published views, for tools and assistants.

Queries are validated against Spark's analyzed plan rather than the SQL text, so aliases, comments, subqueries
and computed identifiers cannot hide a reference to another table. This guards against mistakes. For untrusted
callers, also restrict access in the storage layer.
"""

from collections.abc import Iterator
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from storemart.models.catalog import PUBLISHED
from storemart.session import settings

MAX_ROWS = 100

# Spark node names for plan leaves that read no table, and for nodes that execute external code.
_TABLELESS_NODES = {"OneRowRelation", "LocalRelation", "CTERelationRef"}
_EXTERNAL_CODE_NODES = ("CallMethodViaReflection", "TryReflect", "ScriptTransformation")

# Serialize parsing so that one thread cannot restore a session setting while another is parsing its query.
_PARSER_LOCK = Lock()


class RejectedQueryError(ValueError):
    """Raised when a query is not a single SELECT over the published views."""


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _iter_referenced_tables(plan: JavaObject) -> Iterator[str]:
    """Yield the name of each view in an analyzed plan, and a generic label for any other data source."""
    if plan.nodeName() == "View":
        yield plan.desc().identifier().unquotedString().lower()
        return
    children = _seq_to_list(plan.children())
    if not children and plan.nodeName() not in _TABLELESS_NODES:
        yield "a stored table or file"
    for subplan in children + _seq_to_list(plan.subqueries()):
        yield from _iter_referenced_tables(subplan)


def _runs_external_code(node: JavaObject, is_plan: bool = True) -> bool:
    if node.nodeName() == "View":
        return False
    subnodes = [(child, is_plan) for child in _seq_to_list(node.children())]
    if is_plan:
        subnodes += [(subquery, True) for subquery in _seq_to_list(node.subqueries())]
        subnodes += [
            (expression, False) for expression in _seq_to_list(node.expressions())
        ]
    return node.nodeName() in _EXTERNAL_CODE_NODES or any(
        _runs_external_code(*subnode) for subnode in subnodes
    )


def query_published(
    spark: SparkSession, query: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Run a single SELECT over the registered published views and return at most `max_rows` rows."""
    try:
        # Disable variable substitution, or Spark would expand `${env:NAME}` to that environment variable's value.
        with _PARSER_LOCK, settings(spark, {"spark.sql.variable.substitute": "false"}):
            # `spark.sql` executes commands eagerly, so first check that the SQL parses as a plain query.
            spark._jsparkSession.sessionState().sqlParser().parseQuery(
                query.rstrip("; \t\r\n").replace("${", "$ {")
            )
            result = spark.sql(query)
    except AnalysisException as error:
        raise RejectedQueryError(
            f"Expected one SELECT over the published views: {error}"
        ) from error

    plan = result._jdf.queryExecution().analyzed()
    referenced_tables = set(_iter_referenced_tables(plan))
    if not referenced_tables or not referenced_tables <= PUBLISHED.keys():
        disallowed = (
            ", ".join(sorted(referenced_tables - PUBLISHED.keys())) or "no table"
        )
        raise RejectedQueryError(
            f"A query must read only {', '.join(PUBLISHED)}; this one reads {disallowed}."
        )
    if _runs_external_code(plan):
        raise RejectedQueryError("A query may not call Java methods or scripts.")
    return result.limit(max_rows)
