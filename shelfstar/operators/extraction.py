"""Extract elements from an HTML column on the executors that read the pages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfstar.functions import markup
from shelfstar.functions.markup import PageParser, ExtractionRule
from shelfstar.functions.text import decode_utf8

# Serialize the module with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)


def extract_elements(
    df: DataFrame, html_col: str, rules: Mapping[str, ExtractionRule]
) -> DataFrame:
    """Replace ``html_col`` with one column per extraction rule, dropping rows with null HTML.

    Each rule produces an array of structs in document order or, with ``first``, one struct or null.
    Each page is transferred to Python once, in Arrow batches, regardless of the number of rules.
    There is no shuffle, so this also works on streaming DataFrames.
    """
    passthrough = [field for field in df.schema if field.name != html_col]
    extracted = [
        StructField(name, _match_array_type(rule)) for name, rule in rules.items()
    ]
    schema = StructType(passthrough + extracted)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parser = PageParser(list(rules.values()))
        for batch in batches:
            *columns, pages = batch.columns
            # Use Arrow's list layout for each field: flat values plus each page's end offset.
            buffers = [([], [0]) for rule in rules.values() for _ in rule.fields]
            for html in pages:
                for (values, offsets), matches in zip(
                    buffers, parser.read(html.as_py())
                ):
                    values += matches
                    offsets.append(len(values))
            buffer_iter = iter(buffers)
            for rule in rules.values():
                values, offsets = zip(*islice(buffer_iter, len(rule.fields)))
                arrays = [
                    pa.array(field_values, pa.string()) for field_values in values
                ]
                elements = pa.StructArray.from_arrays(arrays, list(rule.fields))
                columns.append(pa.ListArray.from_arrays(offsets[0], elements))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return (
        df.filter(col(html_col).isNotNull())
        .select(
            *(field.name for field in passthrough),
            decode_utf8(col(html_col)).alias(html_col),
        )
        .mapInArrow(extract_from_batches, schema)
        .withColumns({name: get(name, 0) for name, rule in rules.items() if rule.first})
    )


def _match_array_type(rule: ExtractionRule) -> ArrayType:
    return ArrayType(
        StructType([StructField(name, StringType()) for name in rule.fields])
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    HTML compresses so well that a single input split can take many seconds to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
