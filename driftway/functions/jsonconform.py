"""Converting JSON text to a declared nested schema with lenient, case-insensitive rules.

``from_json`` with a struct schema is case-sensitive and rejects quoted
numbers, so conversion goes level by level: each object is parsed once into
a map whose values keep nested JSON as compact text, keys are matched to
declared names ignoring case, and each value is converted by its declared
type.  Everything is a built-in expression, so the work stays in the JVM.

Rules
-----
* the text must be one JSON object, else ``malformed_json``; so is a text
  nested deeper than Spark's JSON reader allows (1,000 levels);
* two keys of one object equal ignoring case give ``duplicate_key``;
* unknown keys are dropped, missing or null ones give NULL;
* a declared string takes text as is and any other JSON value as its compact
  JSON text; double and int take numbers or numeric text; boolean takes
  true/false; arrays and objects take JSON arrays and objects, also quoted;
* any other mismatch gives ``type_mismatch``.

A record gets the first reason in the order malformed_json, duplicate_key,
type_mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED = "malformed_json"
DUPLICATE = "duplicate_key"
MISMATCH = "type_mismatch"
#: Reasons by flaw: a value has the greatest flaw of its parts, and 0 if it converts.
REASONS = {1: MISMATCH, 2: DUPLICATE, 3: MALFORMED}


def parse_object(text: Column) -> Column:
    """``map<string,string>`` of a JSON object's members, NULL unless ``text`` is one object."""
    m = F.from_json(text, "map<string,string>")
    return F.when(F.rtrim(text).endswith("}"), m)


def has_duplicate_keys(text: Column) -> Column:
    """True when two top-level keys of a JSON object are equal ignoring case."""
    keys = F.json_object_keys(text)
    return F.coalesce(F.size(keys) != F.size(F.array_distinct(F.transform(keys, F.lower))), F.lit(False))


def member(obj: Column, name: str) -> Column:
    """The value of key ``name`` in a parsed object, matched ignoring case."""
    lname = name.lower()
    return F.get(F.map_values(F.map_filter(obj, lambda k, v: F.lower(k) == F.lit(lname))), 0)


def let(value: str, name: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def converted(text: str, dtype: T.DataType, level: int = 0) -> str:
    """SQL for (value, flaw) of the JSON value in ``text``, converted to ``dtype``; a NULL text gives NULL."""
    if isinstance(dtype, T.StringType):
        return f"named_struct('value', {text}, 'flaw', 0)"
    if isinstance(dtype, T.StructType):
        return converted_object(f"from_json({text}, 'map<string,string>')", dtype, level, f"if({text} IS NULL, 0, 1)")
    if isinstance(dtype, T.ArrayType):
        items, item = f"items{level}", f"item{level}"
        inner = converted(item, dtype.elementType, level + 1)
        parts = f"transform(from_json({text}, 'array<string>'), {item} -> {inner})"
        return let(parts, items, f"named_struct('value', {items}.value, 'flaw', if({items} IS NULL, if({text} IS NULL, 0, 1), "
                                 f"coalesce(array_max({items}.flaw), 0)))")
    if isinstance(dtype, T.BooleanType):
        value = f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)):
        # Java also reads a number with the suffix of its type.
        value = f"if({text} RLIKE '[0-9.][dDfF]$', NULL, try_cast({text} AS double))"
        if not isinstance(dtype, (T.DoubleType, T.FloatType)):
            value = let(value, f"number{level}", f"if(number{level} = floor(number{level}), try_cast(number{level} AS {dtype.simpleString()}), NULL)")
    else:
        raise TypeError(f"unsupported declared type {dtype.simpleString()}")
    name = f"value{level}"
    return let(value, name, f"named_struct('value', {name}, 'flaw', if({name} IS NULL AND {text} IS NOT NULL, 1, 0))")


def converted_object(members: str, dtype: T.StructType, level: int, flaw_if_none: str) -> str:
    """SQL for (value, flaw) of an object, given as a map of its members' texts that is NULL if there is no object."""
    members_, keys, parts, name, text = (f"{word}{level}" for word in ("members", "keys", "parts", "name", "text"))
    # Fields of one type share one expression, which keeps the plan small however many fields are declared.
    by_type: dict[str, list[T.StructField]] = {}
    for field in dtype.fields:
        by_type.setdefault(ddl(field.dataType), []).append(field)
    place = {field.name: f"{parts}.t{i}[{j}].value" for i, fields in enumerate(by_type.values()) for j, field in enumerate(fields)}
    member = let(f"get(map_values({members_}), int(array_position({keys}, {name})) - 1)", text, "{}")
    each = ", ".join("'t{}', transform(array({}), {} -> {})".format(
        i, ", ".join(quoted(field.name.lower()) for field in fields), name,
        member.format(converted(text, fields[0].dataType, level + 1))) for i, fields in enumerate(by_type.values()))
    flaws = ", ".join(f"array_max({parts}.t{i}.flaw)" for i in range(len(by_type)))
    value = f"CAST(struct({', '.join(place[field.name] for field in dtype.fields)}) AS {ddl(dtype)})"
    flaw = f"greatest(0, if(size({keys}) = size(array_distinct({keys})), 0, 2), {flaws})"
    whole = let(f"named_struct({each})", parts, f"named_struct('value', {value}, 'flaw', {flaw})")
    found = let(f"transform(map_keys({members_}), key -> lower(key))", keys, whole)
    return let(members, members_, f"if({members_} IS NULL, named_struct('value', CAST(NULL AS {ddl(dtype)}), 'flaw', {flaw_if_none}), {found})")


def quoted(text: str) -> str:
    """The text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ddl(dtype: T.DataType) -> str:
    """The type as SQL, with quoted field names."""
    if isinstance(dtype, T.StructType):
        return "struct<" + ", ".join(f"`{f.name}`: {ddl(f.dataType)}" for f in dtype.fields) + ">"
    return f"array<{ddl(dtype.elementType)}>" if isinstance(dtype, T.ArrayType) else dtype.simpleString()


def conform_frame(df: DataFrame, schemas: dict[str, T.StructType], body: str = "body",
                  entity: str = "entity", records: bool = True) -> DataFrame:
    """Add ``_reason`` and (with ``records``) one ``_rec_<entity>`` struct per declared entity.

    Each row is converted once, by the schema of its own ``entity``.  Rows of
    entities without a schema get NULLs.
    """
    # A list of one object: what follows the object in the text makes the list unreadable or longer.
    listed = f"from_json(concat('[', `{body}`, ']'), 'array<map<string,string>>')"
    only = let(listed, "listed", f"if(size(listed) = 1 AND rtrim(`{body}`) LIKE '%}}', listed[0], NULL)")
    names = sorted(schemas)
    found = [F.when(F.col(entity) == name, F.expr(converted_object(only, schemas[name], 0, "3"))).alias(f"e{i}")
             for i, name in enumerate(names)]
    # Filters on what a generator returns stay above it, so no body is converted a second time for them.
    out = df.select("*", F.explode(F.array(F.struct(F.lit(0).alias("none"), *found))).alias("_found"))
    flaw = F.coalesce(F.lit(None).cast("int"), *[F.col(f"_found.e{i}.flaw") for i in range(len(names))])
    reason = F.element_at(F.create_map(*[F.lit(part) for item in REASONS.items() for part in item]), flaw)
    cols = [reason.alias("_reason")]
    if records:
        cols += [F.when(flaw == 0, F.col(f"_found.e{i}.value")).alias(f"_rec_{name}") for i, name in enumerate(names)]
    return out.select("*", *cols).drop("_found")


def schema_from_columns(rows: list[tuple[int, str, str]]) -> T.StructType:
    """A StructType from ``(ordinal, column_name, hive_type_text)`` rows of a declared schema."""
    fields = []
    for _, name, type_text in sorted(rows):
        fields.append(T.StructField(name, T.DataType.fromDDL(type_text), True))
    return T.StructType(fields)
