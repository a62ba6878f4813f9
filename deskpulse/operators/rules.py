"""Tag rows using a table of regex rules.

Rules have no join key, so they are sent in the task closure, one page at a time. Input rows aren't shuffled,
each pattern is compiled once per task, and only one page of rules is collected to the driver at a time.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.patterns import compile_pattern, pattern_error
from deskpulse.sources.storage import materialize

RULES_PER_PAGE = 10_000


def match_rules(
    df: DataFrame,
    rules: DataFrame,
    fields: Mapping[str, str],
    page_size: int = RULES_PER_PAGE,
) -> DataFrame:
    """Return one row per input row and matching rule, adding ``rule_id`` and ``action``.

    ``fields`` maps pattern columns in ``rules`` to input columns in ``df``. A rule matches if each of its
    patterns is found anywhere in the corresponding value. A null pattern matches everything, a null value
    matches only a null pattern, and a rule with an invalid pattern matches nothing.
    """
    pages = _paginate_rules(rules, page_size)
    first_page = next(pages)
    if len(first_page) < page_size:
        return _apply_rule_page(df, first_page, fields)
    df = materialize(df)
    tagged = _apply_rule_page(df, first_page, fields)
    for page in pages:
        tagged = tagged.unionByName(materialize(_apply_rule_page(df, page, fields)))
    return tagged


def invalid_rules(rules: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return ``rule_id``, ``field``, ``pattern`` and ``problem`` for each pattern that fails to compile."""
    patterns = rules.unpivot("rule_id", list(fields), "field", "pattern")
    return patterns.withColumn("problem", pattern_error("pattern")).dropna(
        subset="problem"
    )


def _paginate_rules(rules: DataFrame, page_size: int) -> Iterator[list[dict]]:
    """Yield pages of rules ordered by ``rule_id``. The last page is always partial and may be empty."""
    remaining = rules
    while True:
        page = [rule.asDict() for rule in remaining.orderBy("rule_id").take(page_size)]
        yield page
        if len(page) < page_size:
            return
        remaining = rules.where(F.col("rule_id") > page[-1]["rule_id"])


def _apply_rule_page(
    df: DataFrame, page: list[dict], fields: Mapping[str, str]
) -> DataFrame:
    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = []
        for rule in page:
            checks = [
                (col, compile_pattern(rule[name]))
                for name, col in fields.items()
                if rule[name] is not None
            ]
            if not any(isinstance(pattern, str) for _, pattern in checks):
                compiled.append(
                    (
                        pa.scalar(rule["rule_id"], pa.int64()),
                        pa.scalar(rule["action"], pa.string()),
                        checks,
                    )
                )
        for batch in batches:
            encoded_columns = {
                col: _dictionary_encode(batch[col]) for col in fields.values()
            }
            for rule_id, action, checks in compiled:
                matched_rows = np.arange(len(batch))
                for col, pattern in checks:
                    values, indices = encoded_columns[col]
                    is_match = np.array(
                        [
                            value is not None and bool(pattern.search(value))
                            for value in values
                        ]
                    )
                    matched_rows = matched_rows[is_match[indices[matched_rows]]]
                if len(matched_rows):
                    tagged = batch.take(matched_rows).append_column(
                        "rule_id", pa.repeat(rule_id, len(matched_rows))
                    )
                    yield tagged.append_column(
                        "action", pa.repeat(action, len(matched_rows))
                    )

    return df.mapInArrow(
        tag_batches,
        StructType([*df.schema, *StructType.fromDDL("rule_id bigint, action string")]),
    )


def _dictionary_encode(column: pa.Array) -> tuple[list[str | None], np.ndarray]:
    """Return a column's distinct values and each row's index into them, so each value is searched only once."""
    encoded = column.dictionary_encode(null_encoding="encode")
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
