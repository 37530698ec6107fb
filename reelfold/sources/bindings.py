"""Parse title lookup service responses in the SPARQL JSON results format."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
)

from reelfold.functions import ColumnOrName
from reelfold.functions.titles import item_id

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it cannot collide with a field in a response body.
_END_SENTINEL = f"end_{uuid4().hex}"

_TERM_SCHEMA = "struct<value: string>"
_BINDING_SCHEMA = (
    f"struct<imdb: {_TERM_SCHEMA}, film: {_TERM_SCHEMA}, countryLabel: {_TERM_SCHEMA}>"
)


def parse_bindings(body: ColumnOrName) -> Column:
    """Parse a response body into an unvalidated array of (`imdb_id`, `wikidata_id`, `country`).

    Returns null unless the body is exactly one complete JSON value with a `results.bindings` array.
    """

    def flatten_binding(binding: Column) -> Column:
        return struct(
            binding["imdb"]["value"].alias("imdb_id"),
            item_id(binding["film"]["value"]).alias("wikidata_id"),
            binding["countryLabel"]["value"].alias("country"),
        )

    # A single non-object element nulls the whole typed array. Only then parse element by element.
    fallback = transform(
        _parse_bindings_array(body, "string"),
        lambda text: from_json(text, _BINDING_SCHEMA),
    )
    return transform(
        coalesce(_parse_bindings_array(body, _BINDING_SCHEMA), fallback),
        flatten_binding,
    )


def _parse_bindings_array(body: ColumnOrName, element_type: str) -> Column:
    # Spark stops parsing after the first JSON value, so wrap the body in an array with a sentinel.
    # The sentinel is the second element only if the body is complete and has no trailing content.
    wrapped = concat(lit("["), body, lit(f',{{"{_END_SENTINEL}":true}}]'))
    results_ddl = f"results: struct<bindings: array<{element_type}>>"
    parsed = from_json(
        wrapped, f"array<struct<{results_ddl}, {_END_SENTINEL}: boolean>>", _STRICT_JSON
    )
    complete = F.filter(
        array(parsed), lambda x: (size(x) == 2) & get(x, 1)[_END_SENTINEL]
    )
    return get(get(complete, 0), 0)["results"]["bindings"]
