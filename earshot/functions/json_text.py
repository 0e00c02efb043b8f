"""Strict parsing of JSON text."""

from collections.abc import Iterable
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    sha2,
)


def parse_json_strict(
    text: Column | str, data_type: str, allow_nan: bool = False
) -> Column:
    """Parse exactly one JSON value of the given array, map or struct type, or return null.

    Plain ``from_json`` ignores trailing content and reads a single object as a one-element array.
    To reject both, the text is wrapped as the first value of an object with exactly two keys. The
    second key is a hash of the text, so input that closes the object early cannot forge it.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": str(allow_nan)}
    sentinel_key = sha2(text, 256)
    wrapped = concat(lit('{"value":'), text, lit(',"'), sentinel_key, lit('":null}'))
    validated = F.filter(
        array(from_json(wrapped, f"map<string, {data_type}>", options)),
        lambda parsed: map_keys(parsed) == array(lit("value"), sentinel_key),
    )
    return get(map_values(get(validated, 0)), 0)


def strip_key_prefixes(text: Column | str, names: Iterable[str]) -> Column:
    """Rewrite JSON text, moving the value of each key that ends in one of ``names`` to that name.

    Only the end of the key is rewritten, so no parsing is needed: the prefixed key remains with a
    null value, and the original value moves to a new key inserted after it. The regex starts with
    the common suffix of the names, because searching for a literal skips most characters.
    """
    names = list(names)
    suffix = commonprefix([name[::-1] for name in names])[::-1]
    key_pattern = rf'{suffix}"(?<=({"|".join(names)})")\s*:'
    return regexp_replace(text, key_pattern, f'{suffix}":null,"$1":')
