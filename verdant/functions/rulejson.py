"""Strict validation and reading of rule documents, JVM-side.

A rule document is a JSON object with up to four arrays of rules
(``skip_if``, ``skip_if_recent``, ``require``, ``defer_if_upcoming``); each
rule is an object with a string ``field``, a string ``operator`` and a
numeric ``value``. ``try_parse_json`` rejects single quotes and truncation
but stops after the first value, so trailing text is caught separately by
tracking bracket depth over the text with its string literals blanked out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.config import RULE_KINDS
from verdant.functions.text import strip_text

# Escapes go first, so that a string literal is a plain run of characters; a repeated group would overflow the stack.
_ESCAPE = r"\\."
_STRING_LITERAL = r'"[^"]*"'
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_SCALAR_TOKEN = r'^(""|-?[0-9.eE+-]+|true|false|null)$'


def _single_value(text: Column) -> Column:
    """True when ``text`` (already parsed as JSON) holds nothing after its first value."""
    blanked = F.regexp_replace(F.regexp_replace(text, _ESCAPE, ""), _STRING_LITERAL, '""')
    brackets = F.regexp_replace(blanked, r"[^\[\]{}]", "")
    n = F.length(brackets)
    # Running depth over all brackets but the last: reaching zero early
    # means a second value follows the first one.
    closes_early = F.aggregate(
        F.slice(F.split(brackets, ""), 1, F.greatest(n - 1, F.lit(0))),
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("z")),
        lambda acc, ch: F.struct(
            (acc["d"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["z"] | ((acc["d"] + F.when(ch.isin("{", "["), 1).otherwise(-1)) == 0)).alias("z"),
        ),
        lambda acc: acc["z"],
    )
    container = blanked.rlike(r"^[\[{]")
    return F.when(
        container,
        blanked.rlike(r"[\]}]$") & ~closes_early,
    ).otherwise(blanked.rlike(_SCALAR_TOKEN))


def _rule_ok(e: Column) -> Column:
    return F.coalesce(
        F.schema_of_variant(e).startswith("OBJECT")
        & (F.schema_of_variant(F.try_variant_get(e, "$.field", "variant")) == "STRING")
        & (F.schema_of_variant(F.try_variant_get(e, "$.operator", "variant")) == "STRING")
        & F.schema_of_variant(F.try_variant_get(e, "$.value", "variant")).rlike(_NUMERIC_VARIANT),
        F.lit(False),
    )


def _kind_ok(doc: Column, kind: str) -> Column:
    """The key is absent, or an array whose every element is a well-formed rule."""
    node = F.try_variant_get(doc, f"$.{kind}", "variant")
    items = F.try_variant_get(doc, f"$.{kind}", "array<variant>")
    return node.isNull() | (
        F.schema_of_variant(node).startswith("ARRAY")
        & F.coalesce(F.forall(items, _rule_ok), F.lit(False))
    )


def parse_rule_document(cell: Column | str) -> Column:
    """The cell parsed as a variant, or null when it is not strict JSON."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    text = strip_text(cell)
    doc = F.try_parse_json(text)
    return F.when(doc.isNotNull() & _single_value(text), doc)


def rule_document_defect(cell: Column | str) -> Column:
    """First defect of a rule document, or null when it is valid.

    'empty' (null or blank), 'not_json' (not one strict JSON value),
    'not_object' (JSON but not an object), 'bad_rule' (a rule array or rule
    of the wrong shape).
    """
    cell = F.col(cell) if isinstance(cell, str) else cell
    text = strip_text(cell)
    doc = parse_rule_document(cell)
    kinds_ok = F.lit(True)
    for kind in RULE_KINDS:
        kinds_ok = kinds_ok & _kind_ok(doc, kind)
    return (
        F.when(cell.isNull() | (text == ""), F.lit("empty"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("not_object"))
        .when(~kinds_ok, F.lit("bad_rule"))
    )
