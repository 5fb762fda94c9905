"""The Python-literal reader against ``ast.literal_eval`` on generated literal text.

Values are generated as Python objects, written out in varied literal styles (either quote,
optional u prefix, escapes, extra spaces, trailing commas), sometimes cut short, and read both
ways. ``ast.literal_eval`` never runs code either; it is the reference for what the text means.
"""

from __future__ import annotations

import ast
import random

from hypothesis import given, settings, strategies as st

from shoplens.sources.literal import with_parsed_literals

TEXT = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF,
                                      blacklist_categories=("Cs",)), max_size=8)
NAME = st.one_of(st.none(), TEXT)
CATEGORIES = st.lists(st.one_of(st.none(), st.lists(NAME, max_size=3)), max_size=3)
RANKS = st.dictionaries(TEXT, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), max_size=3)
RELATED = st.dictionaries(TEXT, st.one_of(st.none(), st.lists(NAME, max_size=3)), max_size=3)


def write_string(s: str, rng: random.Random) -> str:
    """A Python string literal for ``s`` in a randomly chosen style."""
    quote = rng.choice(["'", '"'])
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == quote:
            out.append("\\" + ch)
        elif ch == "\n":
            out.append("\\n")
        elif ord(ch) > 127 and rng.random() < 0.5:
            out.append(f"\\x{ord(ch):02x}" if ord(ch) < 256 else f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return rng.choice(["", "u"]) + quote + "".join(out) + quote


def write(value, rng: random.Random) -> str:
    sep = rng.choice([", ", ",", " , "])
    tail = rng.choice(["", ","]) if value else ""
    if value is None:
        return "None"
    if isinstance(value, str):
        return write_string(value, rng)
    if isinstance(value, int):
        return str(value)
    if isinstance(value, list):
        return "[" + sep.join(write(v, rng) for v in value) + tail + "]"
    items = [f"{write(k, rng)}: {write(v, rng)}" for k, v in value.items()]
    return "{" + sep.join(items) + tail + "}"


def expected(text: str, check):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    return value if check(value) else None


def _str_list(x):
    return isinstance(x, list) and all(e is None or isinstance(e, str) for e in x)


CHECKS = {
    "categories": lambda v: isinstance(v, list) and all(e is None or _str_list(e) for e in v),
    "salesRank": lambda v: isinstance(v, dict) and all(
        isinstance(k, str) and (x is None or type(x) is int) for k, x in v.items()),
    "related": lambda v: isinstance(v, dict) and all(
        isinstance(k, str) and (x is None or _str_list(x)) for k, x in v.items()),
}
SHAPES = {"categories": "array<array<string>>", "salesRank": "map<string,int>",
          "related": "map<string,array<string>>"}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(CATEGORIES, RANKS, RELATED, st.integers(0, 2**32)), min_size=1,
                max_size=40))
def test_reader_agrees_with_literal_eval(spark, rows):
    texts = []
    for cats, ranks, related, seed in rows:
        rng = random.Random(seed)
        row = [write(cats, rng), write(ranks, rng), write(related, rng)]
        if rng.random() < 0.2:
            i = rng.randrange(3)
            row[i] = row[i][: rng.randrange(1, max(2, len(row[i])))]
        texts.append(tuple(row))
    df = spark.createDataFrame(texts, "categories string, salesRank string, related string")
    got = with_parsed_literals(df, SHAPES).collect()
    for text_row, out in zip(texts, got):
        for col, text in zip(("categories", "salesRank", "related"), text_row):
            want = expected(text, CHECKS[col])
            have = out["parsed_" + col]
            assert have == want, (col, text, have, want)


def test_escapes_that_stand_for_no_character_spoil_only_their_field(spark):
    # Made-up values, some deliberately corrupted.
    wanted = {r"[['\ud83d\ude00!']]": [["\U0001f600!"]], r"[['\U0001F600']]": [["\U0001f600"]],
              r"[['\\U00110000']]": [["\\U00110000"]], r"[['\U0010ffff']]": [["\U0010ffff"]],
              r"[['\U00110000']]": None, r"[['\ud83d']]": None, r"[['\ude00\ud83d']]": None,
              r"[['\U0000d83d']]": None, r"[['\x1']]": None, r"[['\u12']]": None, "[[']]": None, "[[u']]": None,
              "[['" + "a\\'" * 3_000 + "']]": [["a'" * 3_000]]}
    rows = spark.createDataFrame([(t,) for t in wanted], "categories string")
    found = with_parsed_literals(rows, {"categories": SHAPES["categories"]}).collect()
    assert {r.categories: r.parsed_categories for r in found} == wanted
