"""Run user-defined data quality checks stored in a rule table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clicksieve.functions.numbers import sum_columns
from clicksieve.functions.times import TimestampLike, to_timestamp_column
from clicksieve.operators.audit import SAMPLE_SIZE, collect_samples_json, to_sample_json
from clicksieve.operators.checks import Check
from clicksieve.operators.duplicates import with_duplicate_stats
from clicksieve.operators.ordering import assign_ids
from clicksieve.operators.skew import join_lookup
from clicksieve.operators.violations import (
    fails,
    explode_failures,
    row_failure_bitmask,
    verdict,
)
from clicksieve.schemas import AUDIT_SCHEMA, CHECK_RULES_SCHEMA, SEVERITIES
from clicksieve.sources.storage import materialize, create_scratch_folder
from clicksieve.sources.tables import read_table, union_by_name

# Rules compile to expressions. Each page of rules runs as a separate job to keep query plans small.
RULES_PER_PAGE = 120

# With many more rules in one scan, the generated code would be too long for the JVM to compile.
RULES_PER_SCAN = 12

_RULE_DEFINITION_COLUMNS = (
    "kind",
    "column_name",
    "scope_event",
    "accepted",
    "min_value",
    "max_value",
)

_RULE_ERROR_SCHEMA = (
    StructType().add("rule_id", LongType()).add("problem", StringType())
)
_PARTIAL_RESULT_SCHEMA = StructType(
    [
        *_RULE_ERROR_SCHEMA,
        *(StructField(name, LongType()) for name in ("tested", "violations", "id")),
    ]
)


def rule_to_check(rule: Row) -> Check:
    """Convert a rule table row to a check. Null entries in ``accepted`` match nothing."""
    return Check(
        name=rule.check_name,
        severity=rule.severity,
        kind=rule.kind,
        column=rule.column_name,
        scope_event=rule.scope_event,
        accepted=tuple(entry for entry in rule.accepted or () if entry is not None),
        min_value=rule.min_value,
        max_value=rule.max_value,
        threshold=rule.threshold_violations,
        sample_fields=() if rule.column_name == "id" else (rule.column_name,),
    )


def paginate_checks(
    rules: DataFrame, size: int, *order_by: str
) -> Iterator[dict[int, Check]]:
    """Yield pages of checks keyed by rule id, including checks that cannot run."""
    rows = rules.orderBy(*order_by, "rule_id").toLocalIterator()
    while page := {row.rule_id: rule_to_check(row) for row in islice(rows, size)}:
        yield page


def checks_to_rules(spark: SparkSession, checks: Mapping[int, Check]) -> DataFrame:
    """Build a rule table from checks keyed by rule id."""
    rows = [
        {
            "rule_id": rule_id,
            "check_name": check.name,
            "severity": check.severity,
            "threshold_violations": check.threshold,
            "kind": check.kind,
            "column_name": check.column,
            "scope_event": check.scope_event,
            "accepted": list(check.accepted) or None,
            "min_value": check.min_value,
            "max_value": check.max_value,
        }
        for rule_id, check in checks.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(CHECK_RULES_SCHEMA)),
        CHECK_RULES_SCHEMA,
    )


def run_custom_rules(
    events: DataFrame, rules: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Audit events against any number of rules. A rule that cannot run gets ERROR without blocking the others."""
    status = (
        when(col("problem").isNotNull(), "ERROR").otherwise(verdict()).alias("status")
    )
    sample_ids = when(
        col("violations") > 0, array_join(col("sample_ids").cast("array<string>"), ",")
    )
    return _run_rules(events, rules, as_of).select(
        "rule_id",
        "check_name",
        "severity",
        "tested",
        "violations",
        status,
        sample_ids.alias("sample_ids"),
    )


def rule_findings(
    events: DataFrame, rules: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return each rule with its ``violations``, ``sample_json`` and, if it is invalid, a ``problem`` message.

    A rule is invalid if it cannot run or the audit history does not support its severity. Samples contain the id
    and tested value of the five violating rows with the highest ids, even if the rule is within its threshold.
    """
    results = materialize(_run_rules(events, rules, as_of), "rule-results")
    has_valid_severity = coalesce(col("severity").isin(*SEVERITIES), lit(False))
    error = coalesce(
        "problem",
        when(~has_valid_severity, format_string("unknown severity '%s'", "severity")),
    )
    return results.join(
        _build_samples_json(events, results), "rule_id", "left"
    ).withColumn("problem", error)


def rule_audit_rows(
    findings: DataFrame, as_of: datetime, after_id: int = 0
) -> DataFrame:
    """Convert the output of :func:`rule_findings` to audit history rows, assigning ids in rule id order.

    The audit history supports only PASS and FAIL. Unless the caller filters it out, an invalid rule is
    therefore recorded as FAIL, with the reason in its description.
    """
    is_invalid = col("problem").isNotNull()
    description = when(
        is_invalid, format_string("Rule %d could not run: %s", "rule_id", "problem")
    )
    columns = {
        "run_at": to_timestamp_column(as_of),
        "description": description.otherwise(
            format_string("Rule %d: %s on %s", "rule_id", "kind", "column_name")
        ),
        "violations": zeroifnull("violations"),
        "status": when(is_invalid, "FAIL").otherwise(verdict()),
    }
    return (
        assign_ids(findings, ["rule_id"], after_id)
        .withColumns(columns)
        .select(*AUDIT_SCHEMA.names)
    )


def _run_rules(events: DataFrame, rules: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Add ``tested``, ``violations`` and ``sample_ids`` to each rule, or a ``problem`` message if it cannot run.

    Rules that differ only in name, severity or threshold are deduplicated and evaluated once.
    """
    spark = events.sparkSession
    rules = rules.withColumn(
        "test_id", F.min("rule_id").over(Window.partitionBy(*_RULE_DEFINITION_COLUMNS))
    )
    path = create_scratch_folder(spark, "rule-pages")
    for page in paginate_checks(
        rules.where("rule_id = test_id"), RULES_PER_PAGE, "column_name"
    ):
        errors = {
            rule_id: error
            for rule_id, check in page.items()
            if (error := check.problem(events.schema))
        }
        runnable = {
            rule_id: check for rule_id, check in page.items() if rule_id not in errors
        }
        partial_results = [
            df
            for checks in _group_checks_by_scan(runnable, row_level=True)
            for df in _run_row_level(events, checks, as_of)
        ]
        partial_results += [
            df
            for checks in _group_checks_by_scan(runnable, row_level=False)
            for df in _run_unique(events, checks)
        ]
        if errors:
            error_table = pa.table(
                [list(errors), list(errors.values())],
                schema=to_arrow_schema(_RULE_ERROR_SCHEMA),
            )
            partial_results.append(
                spark.createDataFrame(error_table, _RULE_ERROR_SCHEMA)
            )
        union_by_name(partial_results).write.mode("append").parquet(path)

    sample_ids = sort_array(collect_list("id"), asc=False).alias("sample_ids")
    results = (
        read_table(spark, path, _PARTIAL_RESULT_SCHEMA)
        .groupBy(col("rule_id").alias("test_id"))
        .agg(
            *sum_columns("tested", "violations"),
            sample_ids,
            F.max("problem").alias("problem"),
        )
        .withColumns(
            {
                name: when(col("problem").isNull(), col(name))
                for name in ("tested", "violations")
            }
        )
    )
    return rules.join(results, "test_id")


def _build_samples_json(events: DataFrame, results: DataFrame) -> DataFrame:
    """Fetch the sampled violations' values for all rules in one scan, reading only the tested columns."""
    samples = results.select(
        "rule_id", "column_name", explode("sample_ids").alias("id")
    )
    # Only runnable rules have samples, so the collected names are a subset of the event columns.
    tested_columns = {
        "id",
        *(name for (name,) in samples.select("column_name").distinct().collect()),
    }
    json_exprs = (
        when(col("column_name") == name, to_sample_json("id", *{name} - {"id"}))
        for name in sorted(tested_columns)
    )
    violations = join_lookup(
        events.select(*sorted(tested_columns)), samples, ["id"], "id"
    )
    return violations.groupBy("rule_id").agg(
        collect_samples_json(coalesce(*json_exprs), bitwise_not("id"))
    )


def _group_checks_by_scan(
    checks: Mapping[int, Check], row_level: bool
) -> Iterator[dict[int, Check]]:
    """Yield one batch of checks per scan, sorted by column so that each scan reads few columns."""
    sorted_rules = sorted(
        (check.column, rule_id)
        for rule_id, check in checks.items()
        if check.is_row_level == row_level
    )
    for start in range(0, len(sorted_rules), RULES_PER_SCAN):
        yield {
            rule_id: checks[rule_id]
            for _, rule_id in sorted_rules[start : start + RULES_PER_SCAN]
        }


def _rule_id(checks: Mapping[int, Check]) -> Column:
    """Map ``position``, a check's index within its scan, to its rule id."""
    return get(lit(list(checks)), "position").cast("long").alias("rule_id")


def _count_rule_violations(
    rows: DataFrame, checks: Mapping[int, Check], is_violation: Callable[[int], Column]
) -> DataFrame:
    """Count each rule's in-scope events and violations in a single aggregation."""
    counts = (
        struct(
            count_if(check.in_scope()).alias("tested"),
            count_if(is_violation(position)).alias("violations"),
        )
        for position, check in enumerate(checks.values())
    )
    rule_counts = rows.agg(array(*counts).alias("counts")).select(
        posexplode("counts").alias("position", "counts")
    )
    return rule_counts.select(_rule_id(checks), "counts.*")


def _run_row_level(
    events: DataFrame, checks: Mapping[int, Check], as_of: TimestampLike
) -> list[DataFrame]:
    suite = list(checks.values())
    flagged = events.select("id", "event_name", row_failure_bitmask(as_of, suite))
    return [
        _count_rule_violations(flagged, checks, fails),
        _sample_latest_violations(
            explode_failures(flagged, suite).select(_rule_id(checks), "id")
        ),
    ]


def _run_unique(events: DataFrame, checks: Mapping[int, Check]) -> list[DataFrame]:
    """Run each uniqueness check on its in-scope events, sharing shuffles across all checks."""
    keys = array(*(check.unique_key(events.schema) for check in checks.values()))
    keyed = events.select("id", posexplode(keys).alias("position", "key")).where(
        col("key").isNotNull()
    )
    duplicate_stats = with_duplicate_stats(keyed, ["position", "key"])
    duplicates = materialize(
        duplicate_stats.where("id > first_id").select(_rule_id(checks), "id"), "surplus"
    )
    violation_counts = duplicates.groupBy("rule_id").agg(count("*").alias("violations"))
    return [
        _count_rule_violations(events, checks, lambda _: lit(False)),
        violation_counts,
        _sample_latest_violations(duplicates),
    ]


def _sample_latest_violations(violations: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("rule_id").orderBy(desc("id")))
    return (
        violations.withColumn("rank", rank)
        .where(col("rank") <= SAMPLE_SIZE)
        .select("rule_id", "id")
    )
