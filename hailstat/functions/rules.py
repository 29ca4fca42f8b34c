"""Evaluate validation rules, producing one row per violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, when


def explode_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition in `rules`, with the rule's name in `rule`."""
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.withColumn("rule", explode(violations)).filter(isnotnull("rule"))
