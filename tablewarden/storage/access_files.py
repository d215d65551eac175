"""Write path rules as YAML access files, the inverse of `sources.rule_files`."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    regexp_extract_all,
    repeat,
    size,
    split,
    transform,
    when,
)

from tablewarden.operators.skew import estimate_task_count
from tablewarden.sources.rule_files import LEVEL_KEY
from tablewarden.storage.text_folders import save_lines
from tablewarden.storage.versioned import VersionedFolder

# Characters that must be escaped in a double-quoted YAML string.
_SPECIAL_CHARS_PATTERN = r'["\\\x00-\x1f\x7f-\x9f  ﻿￾￿]'
_MAX_SIMPLE_KEY_LENGTH = 1000


class AccessFiles(VersionedFolder):
    """One access file per project, stored as the only text file in `project_name=<name>`."""

    def write(self, rules: DataFrame) -> str:
        """Write rules whose paths start and end with a slash, and return the output folder.

        Each YAML key is a row, and sorting the rows by key path produces the nesting, so no task
        holds a whole file in memory. A path segment that starts with `LEVEL_KEY` cannot be
        represented, so rules at or below it are skipped.
        """
        segments = split("rule_path", "/")
        key_prefix = expr(
            "array('databases', database_name, identity_type || 's', identity_name)"
        )
        keys = concat(
            key_prefix, F.slice(segments, 2, size(segments) - 2), lit([LEVEL_KEY])
        )
        entries = (
            rules.where(~col("rule_path").contains(f"/{LEVEL_KEY}"))
            .repartition(estimate_task_count(rules), "project_name")
            .withColumn("keys", keys)
            .selectExpr("*", "posexplode(keys) AS (depth, key)")
            .selectExpr(
                *("project_name", "depth", "key", "slice(keys, 1, depth + 1) AS place"),
                "if(depth + 1 = size(keys), access_level, NULL) AS level",
            )
            .distinct()
        )
        sorted_entries = entries.sortWithinPartitions("project_name", "place")
        lines = sorted_entries.withColumn("key", _quote_yaml_string(col("key"))).select(
            "project_name", _format_yaml_line()
        )
        self._commit(partial(save_lines, lines, ["project_name"]), True, "files")
        return self.newest().path


def _quote_yaml_string(value: Column) -> Column:
    def escape_character(character: Column) -> Column:
        escape_sequence = format_string("\\u%04x", F.ascii(character))
        return when(character.rlike(_SPECIAL_CHARS_PATTERN), escape_sequence).otherwise(
            character
        )

    characters = regexp_extract_all(value, lit("(?s)."), 0)
    escaped = when(
        value.rlike(_SPECIAL_CHARS_PATTERN),
        array_join(transform(characters, escape_character), ""),
    )
    return concat(lit('"'), escaped.otherwise(value), lit('"'))


def _format_yaml_line() -> Column:
    indent = repeat(lit("  "), col("depth"))
    key = col("key")
    entry = (
        when(col("level").isNotNull(), concat(lit(f"{LEVEL_KEY}: "), "level"))
        .when(length(key) <= _MAX_SIMPLE_KEY_LENGTH, concat(key, lit(":")))
        .otherwise(concat(lit("? "), key, lit("\n"), indent, lit(":")))
    )
    return concat(indent, entry).alias("line")
