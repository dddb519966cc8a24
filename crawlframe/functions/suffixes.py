"""Extract registrable domains using public suffix rules."""

import hashlib
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

# Ten times the size of the public suffix list. Rules become literals in the query plan, so their count is capped.
MAX_RULES = 100_000


class SuffixRules:
    """Compiles plain (``co.uk``), wildcard (``*.ck``) and exception (``!www.ck``) rules into one expression.

    The list does not grow with the crawl. Each rule length becomes one hash-set lookup in generated
    code, so domains are resolved, and intra-domain links dropped, before any shuffle.
    """

    def __init__(self, rules: Iterable[str]):
        self.rules = sorted(set(rules))

    @classmethod
    def from_table(
        cls, df: DataFrame, sections: Sequence[str] = ("icann",)
    ) -> "SuffixRules":
        """Load the given sections of a ``(rule, section)`` table."""
        rows = (
            df.filter(col("section").isin(*sections)).select("rule").take(MAX_RULES + 1)
        )
        if len(rows) > MAX_RULES:
            raise ValueError(
                f"expected a public suffix list of at most {MAX_RULES} rules"
            )
        return cls(row.rule for row in rows)

    @property
    def fingerprint(self) -> str:
        """SHA-256 hash of the rules. A change means that all data derived from them is stale."""
        return hashlib.sha256("\n".join(self.rules).encode()).hexdigest()

    def domain_of(self, host: str) -> Column:
        """Return the domain of the ``host`` column, or null if no rule matches or the host is itself a suffix.

        An exception rule takes precedence and is itself the domain. Otherwise the domain has one more
        label than the longest matching rule.
        """
        exceptions = [rule[1:] for rule in self.rules if rule.startswith("!")]
        suffixes = [rule for rule in self.rules if not rule.startswith("!")]
        cases = [
            f"WHEN {_rule_match_sql(host, labels, rules)} THEN {_host_suffix_sql(host, labels)}"
            for labels, rules in _group_rules_by_label_count(exceptions)
        ]
        cases += [
            f"WHEN {_rule_match_sql(host, labels, rules)} "
            f"THEN if(`{host}` = {_host_suffix_sql(host, labels)}, NULL, {_host_suffix_sql(host, labels + 1)})"
            for labels, rules in _group_rules_by_label_count(suffixes)
        ]
        return (
            expr(f"CASE {' '.join(cases)} END") if cases else lit(None).cast("string")
        )


def _group_rules_by_label_count(rules: list[str]) -> list[tuple[int, list[str]]]:
    def count_labels(rule: str) -> int:
        return rule.count(".") + 1

    return [
        (count, list(group))
        for count, group in groupby(
            sorted(rules, key=count_labels, reverse=True), count_labels
        )
    ]


def _rule_match_sql(host: str, labels: int, rules: list[str]) -> str:
    """Build a SQL predicate for ``host`` matching any of ``rules``, which all have a label count of ``labels``."""
    plain_rules = []
    wildcard_parents = []
    conditions = []
    for rule in rules:
        parts = rule.split(".")
        if "*" not in parts:
            plain_rules.append(_quote_sql_literal(rule))
        elif rule.startswith("*.") and "*" not in parts[1:]:
            wildcard_parents.append(_quote_sql_literal(rule[2:]))
        else:
            pattern = (
                r"\A"
                + r"\.".join(
                    "[^.]*" if part == "*" else rf"\Q{part}\E" for part in parts
                )
                + r"\z"
            )
            conditions.append(
                f"{_host_suffix_sql(host, labels)} RLIKE {_quote_sql_literal(pattern)}"
            )
    if plain_rules:
        conditions.append(
            f"{_host_suffix_sql(host, labels)} IN ({', '.join(plain_rules)})"
        )
    if wildcard_parents:
        parent_sql = _host_suffix_sql(host, labels - 1)
        conditions.append(
            f"({parent_sql} IN ({', '.join(wildcard_parents)}) AND {parent_sql} != `{host}`)"
        )
    return " OR ".join(conditions)


def _host_suffix_sql(host: str, labels: int) -> str:
    return f"substring_index(`{host}`, '.', -{labels})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
