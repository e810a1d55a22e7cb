"""General helpers for composing column expressions."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

# UDF output batch size. Limits how many results are held in memory as Python objects at once.
RESULTS_PER_BATCH = 1000


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once. Spark does not reuse subexpressions across CASE branches."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def apply_lambda(sql: str, first: Column, second: Column) -> Column:
    """Apply a two-argument SQL lambda. Large expressions build much faster from SQL than through the Column API."""
    return F.get(
        F.call_function("zip_with", F.array(first), F.array(second), F.expr(sql)), 0
    )


def apply_text_udf(
    func: Callable[[str | None], object], texts: Column, result_type: str
) -> Column:
    """Apply a Python function to a string column as an Arrow UDF. Use only when built-in functions are insufficient."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), RESULTS_PER_BATCH):
                yield pa.array(
                    [
                        func(text.as_py())
                        for text in batch.slice(start, RESULTS_PER_BATCH)
                    ],
                    arrow_type,
                )

    return F.arrow_udf(apply, spark_type)(F.make_valid_utf8(texts))


def expand_struct(rows: DataFrame, struct: str, **new_cols: Column) -> DataFrame:
    """Flatten a struct into top-level columns and append `new_cols`, which replace any fields with the same names.

    This lets an operator pack its input into a struct so that its intermediate columns cannot collide with the input's.
    """
    field_cols = [
        F.col(struct)[name].alias(name)
        for name in rows.schema[struct].dataType.names
        if name.lower() not in new_cols
    ]
    return rows.select(
        struct, *(column.alias(name) for name, column in new_cols.items())
    ).select(*field_cols, *new_cols)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a form that Spark can hash and compare. Maps and variants are serialized to JSON."""
    if _is_comparable(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            to_comparable(value[field.name], field.dataType) for field in data_type
        )
        return F.when(F.isnotnull(value), F.struct(*fields))
    return F.to_json(value)


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a literal mapping, returning null if it is missing."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        key
    ]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total rounded half up to one decimal. Integer arithmetic avoids float rounding errors."""
    return integer_divide(part * 2000 + total, total * 2) / 10.0


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))
