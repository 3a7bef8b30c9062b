"""Declarative data-quality rules, cleansing and deterministic dedup.

A rule set names, per column, a list of rules and optionally a dedup key:

* ``not_null``  - the value is not NULL;
* ``not_empty`` - the value, read as text, is not exactly ``""`` (NULL fails
  too; blanks pass, nothing is trimmed);
* ``regex:<pattern>`` - a Java regular expression is found in the value.

Rows failing any rule are dropped, **then** rows are deduplicated on the key.
The dedup survivor is chosen by a total order (by default the remaining
columns, ascending, NULLs last), so the result does not depend on partitioning.
The survivor is picked with ``row_number() == 1`` over a window on the key;
Spark plans that as a partial ``WindowGroupLimit`` before the shuffle, so a hot
key is already reduced to one row per map task when it is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.schema import quoted

RULE_KINDS = ("not_null", "not_empty", "regex")


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str | None = None

    @staticmethod
    def parse(text: str) -> "Rule":
        """Parse ``not_null``, ``not_empty`` or ``regex:<pattern>``; anything else fails."""
        if text in ("not_null", "not_empty"):
            return Rule(text)
        if text.startswith("regex:"):
            return Rule("regex", text[len("regex:"):])
        raise ValueError(f"unknown rule {text!r}; expected one of not_null, not_empty, regex:<pattern>")

    @property
    def name(self) -> str:
        return "regex" if self.kind == "regex" else self.kind

    def passes(self, col: Column) -> Column:
        """True when the value passes, NULL or False when it fails."""
        if self.kind == "not_null":
            return col.isNotNull()
        if self.kind == "not_empty":
            return col.cast("string") != F.lit("")
        return col.rlike(self.pattern)

    def fails(self, col: Column) -> Column:
        return ~F.coalesce(self.passes(col), F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    """Rules for one table: per-column filters and an optional dedup key."""

    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    dedup_key: Sequence[str] = ()
    order_by: Sequence[str] | None = None

    def __post_init__(self) -> None:
        for rules in self.filters.values():
            for r in rules:
                Rule.parse(r)

    @staticmethod
    def from_dict(spec: Mapping) -> "RuleSet":
        key = spec.get("dedup_key") or ()
        if isinstance(key, str):
            key = (key,)
        return RuleSet(
            filters={c: list(rs) for c, rs in (spec.get("filters") or {}).items()},
            dedup_key=tuple(key),
            order_by=spec.get("order_by"),
        )

    def rules(self) -> list[tuple[str, Rule]]:
        return [(c, Rule.parse(r)) for c, rs in self.filters.items() for r in rs]


# The shipped cleansing rules: customers need a name of Unicode-letter words
# joined by single spaces and a non-empty ID; products and orders a non-empty
# ID. Each table is deduplicated on its ID.
NAME_PATTERN = r"^[\p{L}]+( [\p{L}]+)*$"
SHIPPED_RULES: dict[str, RuleSet] = {
    "customers": RuleSet(
        filters={"Customer_Name": [f"regex:{NAME_PATTERN}", "not_empty", "not_null"],
                 "Customer_ID": ["not_null", "not_empty"]},
        dedup_key=("Customer_ID",),
    ),
    "products": RuleSet(filters={"Product_ID": ["not_null", "not_empty"]}, dedup_key=("Product_ID",)),
    "orders": RuleSet(filters={"Order_ID": ["not_null", "not_empty"]}, dedup_key=("Order_ID",)),
}


def passes_all(rules: RuleSet) -> Column:
    """One boolean column that is True only for rows passing every rule."""
    cond = F.lit(True)
    for c, rule in rules.rules():
        cond = cond & F.coalesce(rule.passes(quoted(c)), F.lit(False))
    return cond


def survivor_order(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str | Column] | None = None) -> list[Column]:
    """The survivor order: ``order_by`` (names sort ascending with NULLs last;
    ``Column`` sort expressions are used as given), or every non-key column."""
    cols = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    return [quoted(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one whole row per key value (NULL keys form one group).

    The survivor is the first row by ``order_by`` (default: the other columns
    in table order), ascending with NULLs last; exact repeats collapse.
    """
    keys = list(keys)
    if not keys:
        return df
    order = survivor_order(df, keys, order_by)
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(*order)
    rn = "__strata_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def cleanse(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Drop rows failing any rule (one ``filter``), then dedup on the rule set's key."""
    out = df
    if rules.filters:
        missing = [c for c in rules.filters if c not in df.columns]
        if missing:
            raise ValueError(f"rules name columns the table lacks: {missing}")
        out = out.filter(passes_all(rules))
    if rules.dedup_key:
        out = dedup(out, rules.dedup_key, rules.order_by)
    return out


def cleanse_tables(tables: Mapping[str, DataFrame], rules: Mapping[str, RuleSet]) -> dict[str, DataFrame]:
    """Cleanse each named table by its own rules; tables without rules pass unchanged.

    Rules for a table outside the set are an error, not a silent skip.
    """
    unknown = sorted(set(rules) - set(tables))
    if unknown:
        raise ValueError(f"rules given for unknown tables: {unknown}")
    return {name: cleanse(df, rules[name]) if name in rules else df for name, df in tables.items()}


def rule_failures(df: DataFrame, table_name: str, rules: RuleSet) -> DataFrame:
    """Per column and rule, how many rows fail that rule alone; plus dedup losers.

    One pass over the table computes every count as a conditional sum. The
    ``duplicate_key`` row counts rows that pass all rules but lose dedup.
    """
    aggs = []
    labels = []
    for i, (c, rule) in enumerate(rules.rules()):
        aggs.append(F.count_if(F.coalesce(rule.fails(quoted(c)), F.lit(False))).alias(f"f{i}"))
        labels.append((c, rule.name))
    passing = df.filter(passes_all(rules)) if rules.filters else df
    counts = df.agg(*aggs) if aggs else None
    rows = []
    if counts is not None:
        stack = ", ".join(f"'{c}', '{r}', f{i}" for i, (c, r) in enumerate(labels))
        rows.append(counts.selectExpr(f"stack({len(labels)}, {stack}) as (column, rule, failed)"))
    if rules.dedup_key:
        keys = [quoted(k) for k in rules.dedup_key]
        per_key = passing.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("failed"))
        rows.append(dup.select(F.lit("duplicate_key").alias("column"), F.lit("duplicate_key").alias("rule"), "failed"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(F.lit(table_name).alias("table_name"), "column", "rule", "failed")


def rejected_rows(df: DataFrame, rules: RuleSet, reasons: Sequence[tuple[str, Column]]) -> DataFrame:
    """Every row that :func:`cleanse` drops, tagged with the first matching reason.

    ``reasons`` are (label, failure condition) pairs tried in order; rows that
    pass them all but lose dedup get ``duplicate_key``. Kept and rejected rows
    together account for every input row exactly once.
    """
    reason = F.lit(None).cast("string")
    for label, cond in reversed(list(reasons)):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    failed = tagged.filter(F.col("reason").isNotNull())
    passing = tagged.filter(F.col("reason").isNull()).drop("reason")
    if not rules.dedup_key:
        return failed
    survivors = dedup(passing, rules.dedup_key, rules.order_by)
    losers = passing.exceptAll(survivors).withColumn("reason", F.lit("duplicate_key"))
    return failed.unionByName(losers)
