"""Reading nested values written as Python literals, entirely with Spark expressions.

Catalogue exports hold nested columns as Python literal text, for example
``[['Toys', 'Mini Kits']]`` or ``{'also_viewed': ['B0...'], u'also_bought': [...]}``. The text
is never evaluated. Instead each value goes through four projections, all JVM-side:

1. *tokenize*: ``regexp_extract_all`` splits the text into string literals (optional ``u``
   prefix, either quote, backslash escapes), decimal integers, ``None``, punctuation, and a
   catch-all for anything else;
2. *check*: each token becomes one class letter and the class string must match the grammar of
   the declared shape (list of lists of strings, dict of integers, dict of lists of strings);
   trailing commas are allowed, as Python allows them;
3. *convert*: tokens are rewritten as JSON (escapes decoded and re-quoted, ``None`` -> ``null``,
   trailing commas dropped);
4. *type*: ``from_json`` builds the typed value; a dict with a repeated key keeps its last value.

A value that is present but fails any step is reported as unusable, and its typed column is
NULL. Unsupported literal forms (raw or byte strings, non-decimal integers, implicit string
concatenation) and escapes that stand for no character count as unusable; an escaped surrogate
pair is one character.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.missing import is_missing_text

_HEX = "[0-9a-fA-F]"
_SURROGATE_PAIR = rf"\\u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}"
# An escape that stands for text: no half surrogate pair, no code point above 10FFFF.
_ESCAPE = (rf"(?:\\[^xuU]|\\x{_HEX}{{2}}|{_SURROGATE_PAIR}|\\u(?![dD][89a-fA-F]){_HEX}{{4}}"
           rf"|\\U(?!0000[dD][89a-fA-F])(?:0010|000{_HEX}){_HEX}{{4}})")
_STRING = "|".join(rf"[uU]?{q}[^{q}\\\n]*+(?:{_ESCAPE}[^{q}\\\n]*+)*+{q}" for q in "'\"")
_INTEGER = r"[+-]?(?:[1-9](?:_?[0-9])*|0(?:_?0)*)(?![0-9A-Za-z_.])"
TOKEN_PATTERN = _STRING + r"|" + _INTEGER + r"|None\b|[\[\]{}:,]|[^\s]"

# Pieces of a string body: one escape sequence, or a run of ordinary characters.
ESCAPE_PATTERN = (_SURROGATE_PAIR + r"|\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}"
                  r"|\\[\s\S]|[^\\]+")

# Single-character escapes and what they stand for.
SIMPLE_ESCAPES = {
    "\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\t": "\t", "\\r": "\r",
    "\\a": "\x07", "\\b": "\x08", "\\f": "\x0c", "\\v": "\x0b", "\\\n": "",
}

_L = r"\[(?:[SN](?:,[SN])*,?)?\]"                       # list of strings or None
_LN = f"(?:{_L}|N)"
# Grammars over token classes, one per declared shape.
SHAPES = {
    "array<array<string>>": f"\\[(?:{_LN}(?:,{_LN})*,?)?\\]",
    "map<string,int>": r"\{(?:S:[IN](?:,S:[IN])*,?)?\}",
    "map<string,array<string>>": f"\\{{(?:S:{_LN}(?:,S:{_LN})*,?)?\\}}",
}

# Whole-value grammars for plain literals: strings without backslashes, decimal integers, no
# None, no u prefix, no trailing comma. Such text is also valid single-quoted JSON, so it is read
# by ``from_json`` directly; anything else takes the token path.
_WS = r"[ \t\n\r]*"
_PLAIN_STRING = r"""(?:'[^'\\\n]*'|"[^"\\\n]*")"""
_PLAIN_LIST = f"\\[{_WS}(?:{_PLAIN_STRING}{_WS}(?:,{_WS}{_PLAIN_STRING}{_WS})*)?\\]"
PLAIN_SHAPES = {
    "array<array<string>>":
        f"^{_WS}\\[{_WS}(?:{_PLAIN_LIST}{_WS}(?:,{_WS}{_PLAIN_LIST}{_WS})*)?\\]{_WS}$",
    "map<string,int>":
        f"^{_WS}\\{{{_WS}(?:{_PLAIN_STRING}{_WS}:{_WS}-?[0-9]+{_WS}"
        f"(?:,{_WS}{_PLAIN_STRING}{_WS}:{_WS}-?[0-9]+{_WS})*)?\\}}{_WS}$",
    "map<string,array<string>>":
        f"^{_WS}\\{{{_WS}(?:{_PLAIN_STRING}{_WS}:{_WS}{_PLAIN_LIST}{_WS}"
        f"(?:,{_WS}{_PLAIN_STRING}{_WS}:{_WS}{_PLAIN_LIST}{_WS})*)?\\}}{_WS}$",
}

SPARK_TYPES = {
    "array<array<string>>": T.ArrayType(T.ArrayType(T.StringType())),
    "map<string,int>": T.MapType(T.StringType(), T.IntegerType()),
    "map<string,array<string>>": T.MapType(T.StringType(), T.ArrayType(T.StringType())),
}


def tokens(text: Column) -> Column:
    """The literal's tokens, in order (whitespace between tokens dropped)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


_PUNCTUATION = ("[", "]", "{", "}", ":", ",")
_DIGIT_START = ("+", "-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9")


def _token_class(t: Column) -> Column:
    """S string, I integer, N None, punctuation as itself, X anything else. Plain character
    tests: the tokenizer already guarantees each token's full form."""
    first = F.substring(t, 1, 1)
    second = F.substring(t, 2, 1)
    return (F.when(first.isin("'", '"') & (F.length(t) > 1), F.lit("S"))
            .when(first.isin("u", "U") & second.isin("'", '"'), F.lit("S"))
            .when(first.isin(*_DIGIT_START) & (F.length(t) > 1) | first.isin(*_DIGIT_START[2:]),
                  F.lit("I"))
            .when(t == "None", F.lit("N"))
            .when(t.isin(*_PUNCTUATION), t)
            .otherwise(F.lit("X")))


def _code_point(hex_digits: Column) -> Column:
    """The character with the given hexadecimal code point."""
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def _decode_piece(p: Column) -> Column:
    pair = F.decode(F.unhex(F.regexp_replace(p, r"\\u", "")), "UTF-16BE")
    expr = F.when(p.rlike(r"^\\u.*\\u"), pair)
    expr = expr.when(p.rlike(r"^\\[xuU]"), _code_point(F.substring(p, 3, 8)))
    expr = expr.when(p.rlike(r"^\\[0-7]"), _code_point(F.conv(F.substring(p, 2, 3), 8, 16)))
    for escape, value in SIMPLE_ESCAPES.items():
        expr = expr.when(p == escape, F.lit(value))
    return expr.otherwise(p)


def _string_body(t: Column) -> Column:
    """The text between the quotes of a string token (after an optional u prefix)."""
    skip = F.when(F.substring(t, 1, 1).isin("u", "U"), F.lit(2)).otherwise(F.lit(1))
    return F.substring(t, skip + 1, F.length(t) - skip - 1)


def decode_string_token(t: Column) -> Column:
    """The value of one Python string literal token (prefix and quotes removed, escapes
    decoded). Tokens without a backslash, the common case, skip escape decoding."""
    body = _string_body(t)
    pieces = F.regexp_extract_all(body, F.lit(ESCAPE_PATTERN), 0)
    return F.when(~body.contains("\\"), body).otherwise(
        F.array_join(F.transform(pieces, _decode_piece), ""))


def _json_string(s: Column) -> Column:
    quoted = F.when(~(s.contains('"') | s.contains("\\")), s).otherwise(
        F.regexp_replace(s, r'(["\\])', r"\\$1"))
    return F.concat(F.lit('"'), quoted, F.lit('"'))


def _json_token(t: Column, cls: Column, nxt: Column) -> Column:
    return (F.when(cls == "S", _json_string(decode_string_token(t)))
            .when(cls == "I", F.regexp_replace(F.regexp_replace(t, "_", ""), r"^\+", ""))
            .when(cls == "N", F.lit("null"))
            .when((t == ",") & nxt.isin("]", "}"), F.lit(""))
            .otherwise(t))


def _keep_last_key(m: Column) -> Column:
    """Drop all but the last entry of any repeated map key (``m`` should be a column
    reference: it is read several times)."""
    entries = F.map_entries(m)

    def repeated_later(e: Column, i: Column) -> Column:
        rest = F.slice(entries, i + 2, F.size(entries))
        return F.exists(rest, lambda x: x["key"] == e["key"])

    kept = F.filter(entries, lambda e, i: ~repeated_later(e, i))
    return F.when(m.isNotNull(), F.map_from_entries(kept))


# Expression sets already built, by (Spark context, column, shape): building them issues a few
# hundred client calls, and every job reading the same export parses the same columns.
_EXPRESSIONS: dict[tuple, tuple] = {}


def _stage_expressions(name: str, shape: str) -> tuple[Column, ...]:
    """The five per-stage expressions for one column: plain-value flag, tokens, token classes,
    raw parsed value and final value (each referring to the previous stage's column)."""
    key = (id(SparkContext._active_spark_context), name, shape)
    if key not in _EXPRESSIONS:
        plain, tok, cls, raw = (f"__{part}_{name}" for part in ("plain", "tok", "cls", "raw"))
        json_options = {"allowUnquotedControlChars": "true"}
        value_type = SPARK_TYPES[shape]
        toks, classes = F.col(tok), F.col(cls)
        json = F.array_join(F.transform(
            toks, lambda t, i: _json_token(t, F.get(classes, i), F.get(toks, i + 1))), "")
        well_formed = F.array_join(classes, "").rlike("^" + SHAPES[shape] + "$")
        _EXPRESSIONS[key] = (
            (~is_missing_text(name) & F.col(name).rlike(PLAIN_SHAPES[shape])).alias(plain),
            F.when(~F.col(plain), tokens(F.col(name))).alias(tok),
            F.transform(tok, _token_class).alias(cls),
            F.when(F.col(plain), F.from_json(F.col(name), value_type, json_options))
            .when(~is_missing_text(name) & well_formed, F.from_json(json, value_type, json_options))
            .alias(raw),
            _keep_last_key(F.col(raw)) if shape.startswith("map") else F.col(raw),
        )
    return _EXPRESSIONS[key]


def with_parsed_literals(df: DataFrame, shapes: dict[str, str],
                         prefix: str = "parsed_") -> DataFrame:
    """Add ``<prefix><column>`` for each text column in ``shapes``: its Python-literal text
    parsed into the declared shape, NULL when missing, malformed or mis-shaped.

    Shapes are ``array<array<string>>``, ``map<string,int>`` and ``map<string,array<string>>``.
    Plain values (the common case) are checked by one whole-value regex and read by
    ``from_json`` directly; only the rest are tokenized. Each step is its own projection, so
    intermediate arrays are computed once per row and referenced, never recomputed inside the
    per-token lambdas.
    """
    exprs = {n: _stage_expressions(n, shape) for n, shape in shapes.items()}
    staged = df
    for stage in range(4):
        staged = staged.select("*", *[e[stage] for e in exprs.values()])
    final = [e[4].alias(prefix + n) for n, e in exprs.items()]
    return staged.select(*[F.col(c) for c in df.columns], *final)


def literal_is_bad(text: Column, parsed: Column) -> Column:
    """True when the text is present but did not parse to the declared shape."""
    return ~is_missing_text(text) & parsed.isNull()
